-- Departments and department pairs in at least 1% of baskets.
WITH latest AS (
  SELECT DISTINCT ON (basket_id) basket_id, items AS raw, customer_id, store_id, event_time
  FROM baskets ORDER BY basket_id, version DESC
), tx AS (
  SELECT basket_id, customer_id, store_id, event_time,
         list_sort(list_distinct(list_filter(coalesce(raw, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS items
  FROM latest
), tx_items AS (
  SELECT basket_id, unnest(items) AS item FROM tx
), m AS (SELECT count(*) AS m FROM tx), dep AS (
  SELECT DISTINCT ti.basket_id, c.department AS item
  FROM tx_items ti JOIN sku_catalog c ON c.sku = ti.item WHERE c.department IS NOT NULL
), counts AS (
  SELECT [a.item] AS items, 1 AS k, count(*) AS freq FROM dep a GROUP BY a.item
  UNION ALL
  SELECT [a.item, b.item], 2, count(*) FROM dep a JOIN dep b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY a.item, b.item
)
SELECT items, k, freq FROM counts WHERE freq >= (SELECT (m + 99) // 100 FROM m)
