WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL), s AS (SELECT item, count(*) AS support FROM g GROUP BY item)
SELECT (row_number() OVER (ORDER BY support DESC, item ASC))::INTEGER AS rank, item, support::BIGINT AS support,
       (support / (SELECT count(DISTINCT basket) FROM g))::DOUBLE AS share
FROM s ORDER BY support DESC, item ASC LIMIT 100
