WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL)
SELECT (SELECT count(DISTINCT basket) FROM g)::BIGINT AS n_baskets,
       (SELECT count(DISTINCT item) FROM g)::BIGINT AS n_items,
       (SELECT count(*) FROM g)::BIGINT AS n_edges,
       (SELECT count(*) FROM edges)::BIGINT AS n_rows,
       (SELECT count(*) FROM edges WHERE item IS NULL OR basket IS NULL)::BIGINT AS n_null_rows
