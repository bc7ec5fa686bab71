-- Frequent basket itemsets (k <= 2) at five supports.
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
), sup AS (SELECT s / 1000.0 AS min_sup, s FROM range(1, 6) r(s))
SELECT sup.min_sup::DOUBLE AS min_sup, m.m::BIGINT AS m_rows, ((sup.s * m.m + 999) // 1000)::BIGINT AS min_count,
       (SELECT count(*) FROM counts WHERE freq >= (sup.s * m.m + 999) // 1000)::BIGINT AS frequent_itemsets
FROM sup, m
