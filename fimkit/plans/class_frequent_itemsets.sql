-- Frequent decile items and pairs within each product class at 5% of the class's listings.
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
), ct AS (
  SELECT tx_items.rid, t.target, item FROM tx_items JOIN t USING (rid) WHERE t.target IS NOT NULL
), counts AS (
  SELECT target, [a.item] AS items, 1 AS k, count(*) AS freq FROM ct a GROUP BY target, a.item
  UNION ALL
  SELECT a.target, [a.item, b.item], 2, count(*) FROM ct a JOIN ct b ON a.rid = b.rid AND a.item < b.item
  GROUP BY a.target, a.item, b.item
), classes AS (SELECT target, count(*) AS class_rows FROM product_features WHERE target IS NOT NULL GROUP BY target)
SELECT c.target, items, k, freq, class_rows::BIGINT AS class_rows FROM counts c JOIN classes USING (target)
WHERE freq >= (5 * class_rows + 99) // 100
