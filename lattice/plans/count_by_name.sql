SELECT k.name, count(*)::BIGINT AS n
FROM city c JOIN country k ON c.country_code = k.code
WHERE c.population > 1000000
GROUP BY k.name
HAVING count(*) >= 3
