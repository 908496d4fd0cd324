SELECT id, country_code, name FROM city WHERE population >= 1000000
