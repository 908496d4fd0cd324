WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL), n AS (SELECT count(DISTINCT basket) AS n FROM g),
t AS (SELECT a.item AS a, b.item AS b, c.item AS c, count(*) AS support
      FROM g a JOIN g b ON a.basket = b.basket AND a.item < b.item
      JOIN g c ON c.basket = a.basket AND b.item < c.item
      GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT (n + 999) // 1000 FROM n))
SELECT [a, b, c] AS items, support::BIGINT AS support FROM t
