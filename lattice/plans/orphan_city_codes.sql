SELECT country_code, count(*)::BIGINT AS n_cities,
       count(*) FILTER (WHERE population > 1000000)::BIGINT AS n_large
FROM city
WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT code FROM country WHERE code IS NOT NULL)
GROUP BY country_code
