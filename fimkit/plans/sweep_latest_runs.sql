-- Latest saved run of each configuration (greatest finished_at, then sweep_id), with the number of runs.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, method, cores, min_sup ORDER BY finished_at DESC, sweep_id DESC) AS rn,
         count(*) OVER (PARTITION BY dataset, method, cores, min_sup) AS runs
  FROM sweep_results
)
SELECT dataset, method, cores, min_sup, sweep_id, m_rows, min_count, frequent_itemsets, time_sec, status, finished_at,
       runs::BIGINT AS runs
FROM r WHERE rn = 1
