-- Pairs each loyalty customer buys together in at least three baskets.
WITH latest AS (
  SELECT DISTINCT ON (basket_id) basket_id, items AS raw, customer_id, store_id, event_time
  FROM baskets ORDER BY basket_id, version DESC
), tx AS (
  SELECT basket_id, customer_id, store_id, event_time,
         list_sort(list_distinct(list_filter(coalesce(raw, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS items
  FROM latest
), tx_items AS (
  SELECT basket_id, unnest(items) AS item FROM tx
), m AS (SELECT count(*) AS m FROM tx), ct AS (SELECT basket_id, customer_id, unnest(items) AS item FROM tx WHERE customer_id IS NOT NULL)
SELECT a.customer_id, [a.item, b.item] AS items, count(*)::BIGINT AS freq
FROM ct a JOIN ct b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.customer_id, a.item, b.item HAVING count(*) >= 3
