-- The twenty most frequent basket pairs (support 0.005) with catalog details of both items.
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
), fp AS (
  SELECT items[1] AS item_a, items[2] AS item_b, freq FROM counts
  WHERE k = 2 AND freq >= (SELECT (5 * m + 999) // 1000 FROM m)
  ORDER BY freq DESC, item_a, item_b LIMIT 20
)
SELECT (row_number() OVER (ORDER BY freq DESC, item_a, item_b))::INTEGER AS rank, item_a, item_b, freq,
       ca.department AS department_a, cb.department AS department_b,
       ca.description AS description_a, cb.description AS description_b
FROM fp LEFT JOIN sku_catalog ca ON ca.sku = item_a LEFT JOIN sku_catalog cb ON cb.sku = item_b
