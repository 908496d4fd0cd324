SELECT country_code, count(*)::BIGINT AS n FROM city WHERE country_code IS NOT NULL GROUP BY country_code
