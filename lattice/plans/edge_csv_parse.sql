WITH l AS (SELECT line_id, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw FROM edge_text),
u AS (SELECT line_id, list_transform(raw, lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                                   THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END) AS f FROM l),
p AS (SELECT line_id, f, CASE WHEN regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) END AS item FROM u)
SELECT line_id, item, f[2] AS basket FROM p WHERE len(f) = 2 AND item IS NOT NULL
