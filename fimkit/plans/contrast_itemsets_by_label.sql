-- Items and pairs frequent among signal or background events, with both supports and their ratio.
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
), lt AS (
  SELECT tx_items.rid, t.label, item FROM tx_items JOIN t USING (rid) WHERE t.label IS NOT NULL
), counts AS (
  SELECT [a.item] AS items, 1 AS k, count(*) FILTER (WHERE label = 1.0) AS fs, count(*) FILTER (WHERE label = 0.0) AS fb
  FROM lt a GROUP BY a.item
  UNION ALL
  SELECT [a.item, b.item], 2, count(*) FILTER (WHERE a.label = 1.0), count(*) FILTER (WHERE a.label = 0.0)
  FROM lt a JOIN lt b ON a.rid = b.rid AND a.item < b.item GROUP BY a.item, b.item
), m AS (
  SELECT count(*) FILTER (WHERE label = 1.0) AS m1, count(*) FILTER (WHERE label = 0.0) AS m0 FROM collisions
)
SELECT items, k, fs::BIGINT AS freq_signal, fb::BIGINT AS freq_background,
       fs / m1 AS support_signal, fb / m0 AS support_background,
       CASE WHEN fb <> 0 THEN (fs / m1) / (fb / m0) END AS ratio
FROM counts, m
WHERE fs >= (5 * m1 + 999) // 1000 OR fb >= (5 * m0 + 999) // 1000
