SELECT c.id, c.country_code, coalesce(k.name, '') AS country_name
FROM city c
LEFT JOIN (SELECT code, max(name) AS name FROM country GROUP BY code) k ON c.country_code = k.code
