SELECT c.id, c.name AS city_name, c.country_code, k.name AS country_name, c.population
FROM city c JOIN country k ON c.country_code = k.code
