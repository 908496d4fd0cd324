WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL), n AS (SELECT count(DISTINCT basket) AS n FROM g),
f AS (SELECT item FROM g GROUP BY item HAVING count(*) >= (SELECT (n + 99) // 100 FROM n))
SELECT [a.item, b.item] AS items FROM f a JOIN f b ON a.item < b.item
