WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL), n AS (SELECT count(DISTINCT basket) AS n FROM g)
SELECT [item] AS items, count(*)::BIGINT AS support FROM g GROUP BY item
HAVING count(*) >= (SELECT (n + 99) // 100 FROM n)
