-- Frequent decile items and pairs within each run at 5% of the run's events.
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
), rt AS (
  SELECT tx_items.rid, t.run_id, item FROM tx_items JOIN t USING (rid)
), counts AS (
  SELECT run_id, [a.item] AS items, 1 AS k, count(*) AS freq FROM rt a GROUP BY run_id, a.item
  UNION ALL
  SELECT a.run_id, [a.item, b.item], 2, count(*) FROM rt a JOIN rt b ON a.rid = b.rid AND a.item < b.item
  GROUP BY a.run_id, a.item, b.item
), runs AS (SELECT run_id, count(*) AS run_rows FROM collisions GROUP BY run_id)
SELECT c.run_id, items, k, freq, run_rows::BIGINT AS run_rows FROM counts c JOIN runs USING (run_id)
WHERE freq >= (5 * run_rows + 99) // 100
