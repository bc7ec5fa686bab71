-- Exact minimum counts of baskets at the standard supports (supports in thousandths).
WITH latest AS (
  SELECT DISTINCT ON (basket_id) basket_id, items AS raw, customer_id, store_id, event_time
  FROM baskets ORDER BY basket_id, version DESC
), tx AS (
  SELECT basket_id, customer_id, store_id, event_time,
         list_sort(list_distinct(list_filter(coalesce(raw, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS items
  FROM latest
), tx_items AS (
  SELECT basket_id, unnest(items) AS item FROM tx
), m AS (SELECT count(*) AS m FROM tx), sup AS (SELECT unnest([1, 2, 3, 4, 5, 10, 20, 70]) AS s)
SELECT (s / 1000.0)::DOUBLE AS min_sup, m::BIGINT AS m, ((s * m + 999) // 1000)::BIGINT AS min_count FROM sup, m
