WITH l AS (SELECT line_id, path, loaded_at, line, string_split(line, ',') AS f FROM edge_text),
p AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[ \t]*[+-]?[0-9]+[ \t]*') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) END AS item FROM l),
g AS (SELECT DISTINCT item, f[2] AS basket FROM p WHERE len(f) = 2 AND item IS NOT NULL),
o AS (SELECT a.item AS a, b.item AS b, a.basket FROM g a JOIN g b ON a.basket = b.basket AND a.item < b.item),
t AS (SELECT o.a, o.b, c.item AS c, o.basket FROM o JOIN g c ON c.basket = o.basket AND c.item > o.b)
SELECT [x.a, x.b, x.c] AS items, [x.basket, y.basket] AS baskets
FROM t x JOIN t y ON x.a = y.a AND x.b = y.b AND x.c = y.c AND x.basket < y.basket
