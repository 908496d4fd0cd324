SELECT CAST(timezone('UTC', seen_at) AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(DISTINCT basket)::BIGINT AS n_baskets, count(DISTINCT item)::BIGINT AS n_items
FROM edges GROUP BY 1
