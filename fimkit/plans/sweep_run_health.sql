-- Failure rate of saved runs per data set, method and support.
SELECT dataset, method, min_sup, count(*)::BIGINT AS runs, count(*) FILTER (WHERE status <> 'ok')::BIGINT AS failed,
       count(*) FILTER (WHERE status <> 'ok') / count(*) AS failure_rate,
       count(DISTINCT min_count)::BIGINT AS min_count_values
FROM sweep_results GROUP BY dataset, method, min_sup
