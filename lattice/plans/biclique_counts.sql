WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL), n AS (SELECT count(DISTINCT basket) AS n FROM g),
p AS (SELECT a.item AS a, b.item AS b, count(*) AS support FROM g a JOIN g b ON a.basket = b.basket AND a.item < b.item
      GROUP BY a.item, b.item HAVING count(*) >= (SELECT (n + 499) // 500 FROM n))
SELECT [a, b] AS items, support::BIGINT AS support, (support * (support - 1) // 2)::BIGINT AS n_bicliques FROM p
