WITH g AS (SELECT DISTINCT item, basket FROM edges WHERE item IS NOT NULL AND basket IS NOT NULL),
n AS (SELECT count(DISTINCT basket) AS n FROM g),
single AS (SELECT item, count(*) AS support FROM g GROUP BY item),
p AS (SELECT a.item AS a, b.item AS b, count(*) AS support FROM g a JOIN g b ON a.basket = b.basket AND a.item < b.item
      GROUP BY a.item, b.item HAVING count(*) >= (SELECT (n + 499) // 500 FROM n)),
r AS (SELECT a AS antecedent, b AS consequent, support FROM p UNION ALL SELECT b, a, support FROM p)
SELECT r.antecedent, r.consequent, r.support::BIGINT AS support,
       r.support / x.support AS confidence,
       (r.support / x.support) / (y.support / (SELECT n FROM n)) AS lift
FROM r JOIN single x ON x.item = r.antecedent JOIN single y ON y.item = r.consequent
WHERE r.support / x.support >= 0.5
