WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL), n AS (SELECT count(DISTINCT basket) AS n FROM g),
s AS (SELECT (n + 999) // 1000 AS s FROM n),
r AS (SELECT basket, ((row_number() OVER (ORDER BY basket::BLOB)) - 1) % 3 AS chunk FROM (SELECT DISTINCT basket FROM g)),
ch AS (SELECT chunk, count(*) AS n_baskets FROM r GROUP BY chunk)
SELECT chunk::INTEGER AS chunk, n_baskets::BIGINT AS n_baskets,
       ((SELECT s FROM s) * n_baskets // (SELECT n FROM n))::BIGINT AS local_threshold
FROM ch
