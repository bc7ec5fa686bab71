-- Monthly support of every overall-frequent basket pair (support 0.005).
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
  SELECT items FROM counts WHERE k = 2 AND freq >= (SELECT (5 * m + 999) // 1000 FROM m)
), mt AS (SELECT basket_id, date_trunc('month', event_time)::DATE AS month, items FROM tx),
months AS (SELECT month, count(*) AS month_baskets FROM mt GROUP BY month),
hits AS (
  SELECT fp.items, mt.month, count(*) AS freq FROM fp JOIN mt ON list_has_all(mt.items, fp.items) GROUP BY fp.items, mt.month
)
SELECT fp.items, months.month, coalesce(hits.freq, 0)::BIGINT AS freq, month_baskets::BIGINT AS month_baskets,
       coalesce(hits.freq, 0) / month_baskets AS support
FROM fp CROSS JOIN months LEFT JOIN hits ON hits.items = fp.items AND hits.month = months.month
