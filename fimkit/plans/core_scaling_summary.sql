-- Single-scan run time per core count with speedup over the fewest cores of the same data set and support.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, min_sup, cores ORDER BY finished_at DESC, sweep_id DESC) AS rn
  FROM sweep_results WHERE method = 'single_scan' AND status = 'ok'
), latest AS (SELECT dataset, min_sup, cores, time_sec FROM r WHERE rn = 1),
base AS (
  SELECT dataset, min_sup, cores AS base_cores, time_sec AS base_time,
         row_number() OVER (PARTITION BY dataset, min_sup ORDER BY cores) AS bn
  FROM latest
)
SELECT l.dataset, l.min_sup, l.cores, l.time_sec, b.base_cores::INTEGER AS base_cores,
       CASE WHEN l.time_sec <> 0 THEN b.base_time / l.time_sec END AS speedup
FROM latest l JOIN base b ON b.dataset = l.dataset AND b.min_sup = l.min_sup AND b.bn = 1
