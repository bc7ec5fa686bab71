-- Basket rows per purchase day, rows arriving more than 24 hours late, and the longest delay in hours.
SELECT CAST(event_time AS DATE) AS event_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 86400000000)::BIGINT AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(event_time)) / 3.6e9 AS max_delay_hours
FROM baskets GROUP BY 1
