SELECT name, list_sort(list_distinct(list(code))) AS codes
FROM country
WHERE code IS NOT NULL
GROUP BY name
HAVING count(DISTINCT code) >= 2
