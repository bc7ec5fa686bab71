-- For each item, the five items most often in the same basket.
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
), dir AS (
  SELECT items[1] AS item, items[2] AS co_item, freq FROM counts WHERE k = 2
  UNION ALL SELECT items[2], items[1], freq FROM counts WHERE k = 2
), f1 AS (SELECT items[1] AS item, freq FROM counts WHERE k = 1),
r AS (SELECT item, co_item, freq, row_number() OVER (PARTITION BY item ORDER BY freq DESC, co_item) AS rank FROM dir)
SELECT r.item, rank::INTEGER AS rank, co_item, r.freq::BIGINT AS pair_freq, r.freq / f1.freq AS confidence
FROM r JOIN f1 USING (item) WHERE rank <= 5
