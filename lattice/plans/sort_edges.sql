SELECT item, basket, seen_at FROM edges
