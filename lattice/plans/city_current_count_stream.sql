WITH l AS (SELECT line_id, path, loaded_at, line, string_split(line, chr(9)) AS f FROM city_text),
p AS (SELECT *,
        CASE WHEN regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(f[5], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[5], ' ' || chr(9)) AS BIGINT) END AS population
      FROM l),
v AS (SELECT line_id, id, f[2] AS name, f[3] AS country_code, f[4] AS district, population
      FROM p WHERE len(f) >= 5 AND id IS NOT NULL AND population IS NOT NULL),
cur AS (SELECT id, arg_max(country_code, line_id) AS country_code, arg_max(population, line_id) AS population FROM v GROUP BY id),
k AS (SELECT line_id, string_split(line, chr(9)) AS f FROM country_text),
kc AS (SELECT f[1] AS code, arg_max(f[2], line_id) AS name FROM k WHERE len(f) >= 15 GROUP BY f[1])
SELECT kc.name, count(*)::BIGINT AS n
FROM cur JOIN kc ON cur.country_code = kc.code
WHERE cur.population > 1000000
GROUP BY kc.name HAVING count(*) >= 3
