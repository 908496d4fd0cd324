WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL)
SELECT basket, list_sort(list(item)) AS items, count(*)::INTEGER AS width FROM g GROUP BY basket
