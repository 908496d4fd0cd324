SELECT item, basket, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*)::BIGINT AS n_rows
FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL GROUP BY item, basket
