WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL), n AS (SELECT count(DISTINCT basket) AS n FROM g),
s AS (SELECT (n + 999) // 1000 AS s FROM n),
r AS (SELECT basket, ((row_number() OVER (ORDER BY basket::BLOB)) - 1) % 3 AS chunk FROM (SELECT DISTINCT basket FROM g)),
ch AS (SELECT chunk, count(*) AS n_baskets FROM r GROUP BY chunk),
th AS (SELECT chunk, greatest(1, (SELECT s FROM s) * n_baskets // (SELECT n FROM n)) AS t FROM ch),
gc AS (SELECT g.item, g.basket, r.chunk FROM g JOIN r USING (basket)),
l AS (SELECT a.chunk, a.item AS a, b.item AS b, c.item AS c, count(*) AS local_support
      FROM gc a JOIN gc b ON a.basket = b.basket AND a.item < b.item
      JOIN gc c ON c.basket = a.basket AND b.item < c.item
      GROUP BY 1, 2, 3, 4)
SELECT l.chunk::INTEGER AS chunk, [a, b, c] AS items, local_support::BIGINT AS local_support
FROM l JOIN th USING (chunk) WHERE local_support >= t
