WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL), w AS (SELECT basket, count(*) AS width FROM g GROUP BY basket)
SELECT width::INTEGER AS width, count(*)::BIGINT AS n_baskets,
       (count(*) * (width * (width - 1) // 2))::BIGINT AS n_pairs,
       (count(*) * (width * (width - 1) * (width - 2) // 6))::BIGINT AS n_triples
FROM w GROUP BY width
