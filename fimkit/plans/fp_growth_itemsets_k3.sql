-- Basket itemsets of up to three items at support 0.005.
WITH latest AS (
  SELECT DISTINCT ON (basket_id) basket_id, items AS raw, customer_id, store_id, event_time
  FROM baskets ORDER BY basket_id, version DESC
), tx AS (
  SELECT basket_id, customer_id, store_id, event_time,
         list_sort(list_distinct(list_filter(coalesce(raw, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS items
  FROM latest
), tx_items AS (
  SELECT basket_id, unnest(items) AS item FROM tx
), m AS (SELECT count(*) AS m FROM tx), counts AS (
  SELECT [a.item] AS items, 1 AS k, count(*) AS freq FROM tx_items a GROUP BY a.item
  UNION ALL
  SELECT [a.item, b.item], 2, count(*) FROM tx_items a JOIN tx_items b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY a.item, b.item
), c3 AS (
  SELECT [a.item, b.item, c.item] AS items, 3 AS k, count(*) AS freq
  FROM tx_items a JOIN tx_items b ON a.basket_id = b.basket_id AND a.item < b.item
  JOIN tx_items c ON c.basket_id = a.basket_id AND b.item < c.item
  GROUP BY a.item, b.item, c.item
)
SELECT items, k, freq FROM (SELECT * FROM counts UNION ALL SELECT * FROM c3)
WHERE freq >= (SELECT (5 * m + 999) // 1000 FROM m)
