-- Rows per dense decile bin of each detector feature.
WITH t AS (
  SELECT row_number() OVER () AS rid, * FROM collisions
), v AS (
  SELECT rid, feature, x FROM (UNPIVOT t ON COLUMNS('^f[0-9]+$') INTO NAME feature VALUE x)
), ranked AS (
  SELECT feature, x,
         row_number() OVER (PARTITION BY feature ORDER BY x) AS rn,
         count(*) OVER (PARTITION BY feature) AS n
  FROM v WHERE NOT isnan(x)
), cuts AS (
  SELECT DISTINCT feature, x AS cut FROM ranked, range(1, 10) r(i) WHERE rn = (i * n + 9) // 10
), cells AS (
  SELECT t.rid, f.pos, 'f' || f.pos AS feature FROM t, (SELECT i AS pos FROM range(0, 28) r(i)) f
), tx_items AS (
  SELECT c.rid, c.pos, c.feature || '_q' || count(k.cut) AS item
  FROM cells c
  LEFT JOIN v ON v.rid = c.rid AND v.feature = c.feature
  LEFT JOIN cuts k ON k.feature = c.feature AND v.x > k.cut
  GROUP BY c.rid, c.pos, c.feature
)
SELECT regexp_extract(item, '^(.*)_q([0-9]+)$', 1) AS feature,
       CAST(regexp_extract(item, '^(.*)_q([0-9]+)$', 2) AS INTEGER) AS bin,
       item, count(*)::BIGINT AS rows
FROM tx_items GROUP BY item
