-- Confidence and lift in both directions of every basket pair at support 0.005.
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
  SELECT items[1] AS a, items[2] AS b, freq FROM counts WHERE k = 2 AND freq >= (SELECT (5 * m + 999) // 1000 FROM m)
), dir AS (SELECT a AS antecedent, b AS consequent, freq FROM fp UNION ALL SELECT b, a, freq FROM fp),
f1 AS (SELECT items[1] AS item, freq FROM counts WHERE k = 1)
SELECT antecedent, consequent, dir.freq::BIGINT AS pair_freq, dir.freq / fa.freq AS confidence,
       dir.freq * (SELECT m FROM m) / (fa.freq * fc.freq) AS lift
FROM dir JOIN f1 fa ON fa.item = antecedent JOIN f1 fc ON fc.item = consequent
