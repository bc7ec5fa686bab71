-- Latest successful single-scan and FP-Growth times per data set, cores and support, with the speedup.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, cores, min_sup, method ORDER BY finished_at DESC, sweep_id DESC) AS rn
  FROM sweep_results WHERE status = 'ok'
), latest AS (SELECT * FROM r WHERE rn = 1)
SELECT s.dataset, s.cores, s.min_sup, s.time_sec AS single_scan_sec, f.time_sec AS fp_growth_sec,
       s.frequent_itemsets AS single_scan_itemsets, f.frequent_itemsets AS fp_growth_itemsets,
       CASE WHEN s.time_sec <> 0 THEN f.time_sec / s.time_sec END AS speedup
FROM latest s JOIN latest f ON s.dataset = f.dataset AND s.cores = f.cores AND s.min_sup = f.min_sup
WHERE s.method = 'single_scan' AND f.method = 'fp_growth'
