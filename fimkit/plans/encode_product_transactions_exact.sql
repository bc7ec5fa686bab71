-- Product transactions: product_id and 93 decile items in feature order.
WITH t AS (
  SELECT row_number() OVER () AS rid, * FROM product_features
), v AS (
  SELECT rid, feature, x::DOUBLE AS x FROM (UNPIVOT t ON COLUMNS('^feat_[0-9]+$') INTO NAME feature VALUE x)
), ranked AS (
  SELECT feature, x,
         row_number() OVER (PARTITION BY feature ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY feature) AS n
  FROM v
), cuts AS (
  SELECT feature, i, x AS cut FROM ranked, range(1, 10) r(i) WHERE rn = (i * n + 9) // 10
), cells AS (
  SELECT t.rid, f.pos, 'feat_' || f.pos AS feature FROM t, (SELECT i AS pos FROM range(1, 94) r(i)) f
), tx_items AS (
  SELECT c.rid, c.pos, c.feature || '_q' || count(k.cut) AS item
  FROM cells c
  LEFT JOIN v ON v.rid = c.rid AND v.feature = c.feature
  LEFT JOIN cuts k ON k.feature = c.feature AND v.x > k.cut
  GROUP BY c.rid, c.pos, c.feature
)
SELECT t.product_id, list(item ORDER BY pos) AS items
FROM tx_items JOIN t USING (rid) GROUP BY t.rid, t.product_id
