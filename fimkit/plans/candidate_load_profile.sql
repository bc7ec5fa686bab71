-- Transactions and item-plus-pair candidates per basket size.
WITH latest AS (
  SELECT DISTINCT ON (basket_id) basket_id, items AS raw, customer_id, store_id, event_time
  FROM baskets ORDER BY basket_id, version DESC
), tx AS (
  SELECT basket_id, customer_id, store_id, event_time,
         list_sort(list_distinct(list_filter(coalesce(raw, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS items
  FROM latest
), tx_items AS (
  SELECT basket_id, unnest(items) AS item FROM tx
), m AS (SELECT count(*) AS m FROM tx)
SELECT len(items)::INTEGER AS length, count(*)::BIGINT AS transactions,
       (count(*) * len(items) * (len(items) + 1) // 2)::BIGINT AS candidates
FROM tx GROUP BY len(items)
