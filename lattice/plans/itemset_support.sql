WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL), n AS (SELECT count(DISTINCT basket) AS n FROM g),
f AS (SELECT item FROM g GROUP BY item HAVING count(*) >= (SELECT (n + 99) // 100 FROM n)),
c AS (SELECT a.item AS a, b.item AS b FROM f a JOIN f b ON a.item < b.item),
s AS (SELECT a.item AS a, b.item AS b, count(*) AS support FROM g a JOIN g b ON a.basket = b.basket AND a.item < b.item
      WHERE a.item IN (SELECT item FROM f) AND b.item IN (SELECT item FROM f) GROUP BY 1, 2)
SELECT [c.a, c.b] AS items, coalesce(s.support, 0)::BIGINT AS support FROM c LEFT JOIN s ON c.a = s.a AND c.b = s.b
