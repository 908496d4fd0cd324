WITH a AS (
  SELECT k.name, count(*)::BIGINT AS n
  FROM city c JOIN country k ON c.country_code = k.code
  WHERE c.population > 1000000
  GROUP BY k.name
  HAVING count(*) >= 3
),
counts AS (
  SELECT country_code AS code, count(*) AS n
  FROM city
  WHERE population >= 1000000 AND country_code IS NOT NULL
  GROUP BY country_code
  HAVING count(*) >= 3
),
b AS (
  SELECT coalesce(k.name, '') AS name, sum(c.n)::BIGINT AS n
  FROM counts c
  LEFT JOIN (SELECT code, max(name) AS name FROM country GROUP BY code) k ON c.code = k.code
  GROUP BY 1
)
SELECT coalesce(a.name, b.name) AS name, a.n AS n_by_name, b.n AS n_by_code
FROM a FULL OUTER JOIN b ON a.name = b.name
WHERE a.n IS DISTINCT FROM b.n
