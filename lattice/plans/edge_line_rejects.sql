WITH l AS (SELECT line_id, path, loaded_at, line, string_split(line, ',') AS f FROM edge_text),
p AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) END AS item FROM l)
SELECT line_id, path, CASE WHEN len(f) <> 2 THEN 'field_count' ELSE 'bad_item' END AS reason, line
FROM p WHERE len(f) <> 2 OR item IS NULL
