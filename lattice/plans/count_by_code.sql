WITH counts AS (
  SELECT country_code AS code, count(*) AS n
  FROM city
  WHERE population >= 1000000 AND country_code IS NOT NULL
  GROUP BY country_code
  HAVING count(*) >= 3
)
SELECT c.code, coalesce(k.name, '') AS name, c.n::BIGINT AS n
FROM counts c
LEFT JOIN (SELECT code, max(name) AS name FROM country GROUP BY code) k ON c.code = k.code
ORDER BY c.code
