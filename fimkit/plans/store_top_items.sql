-- The ten items in the most baskets at each store.
WITH latest AS (
  SELECT DISTINCT ON (basket_id) basket_id, items AS raw, customer_id, store_id, event_time
  FROM baskets ORDER BY basket_id, version DESC
), tx AS (
  SELECT basket_id, customer_id, store_id, event_time,
         list_sort(list_distinct(list_filter(coalesce(raw, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS items
  FROM latest
), tx_items AS (
  SELECT basket_id, unnest(items) AS item FROM tx
), m AS (SELECT count(*) AS m FROM tx), per AS (
  SELECT store_id, item, count(*) AS baskets FROM (SELECT store_id, unnest(items) AS item FROM tx) GROUP BY store_id, item
), r AS (SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY baskets DESC, item) AS rank, item, baskets FROM per)
SELECT store_id, rank::INTEGER AS rank, item, baskets::BIGINT AS baskets FROM r WHERE rank <= 10
