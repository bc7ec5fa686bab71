-- Frequent collision itemsets (k <= 2) at five supports.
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
), counts AS (
  SELECT [a.item] AS items, 1 AS k, count(*) AS freq FROM tx_items a GROUP BY a.item
  UNION ALL
  SELECT [a.item, b.item], 2, count(*) FROM tx_items a JOIN tx_items b ON a.rid = b.rid AND a.item < b.item
  GROUP BY a.item, b.item
), sup AS (
  SELECT s / 1000.0 AS min_sup, s FROM range(1, 6) r(s)
), m AS (SELECT count(*) AS m FROM collisions)
SELECT sup.min_sup::DOUBLE AS min_sup, m.m::BIGINT AS m_rows, ((sup.s * m.m + 999) // 1000)::BIGINT AS min_count,
       (SELECT count(*) FROM counts WHERE freq >= (sup.s * m.m + 999) // 1000)::BIGINT AS frequent_itemsets
FROM sup, m
