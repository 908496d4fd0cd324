SELECT item, count(DISTINCT basket)::BIGINT AS support, count(*)::BIGINT AS edge_rows,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL GROUP BY item
