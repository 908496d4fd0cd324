SELECT item, basket, count(*)::BIGINT AS n_rows, count(DISTINCT seen_at)::BIGINT AS n_seen
FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL
GROUP BY item, basket HAVING count(*) >= 2
