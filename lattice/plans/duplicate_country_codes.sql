SELECT code, count(*)::BIGINT AS n_rows, list_sort(list_distinct(list(name))) AS names
FROM country
GROUP BY code
HAVING count(*) >= 2
