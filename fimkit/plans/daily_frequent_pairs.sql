-- Pairs frequent within each purchase day at 1% of that day's baskets.
WITH latest AS (
  SELECT DISTINCT ON (basket_id) basket_id, items AS raw, customer_id, store_id, event_time
  FROM baskets ORDER BY basket_id, version DESC
), tx AS (
  SELECT basket_id, customer_id, store_id, event_time,
         list_sort(list_distinct(list_filter(coalesce(raw, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS items
  FROM latest
), tx_items AS (
  SELECT basket_id, unnest(items) AS item FROM tx
), m AS (SELECT count(*) AS m FROM tx), dt AS (SELECT basket_id, CAST(event_time AS DATE) AS event_date, unnest(items) AS item FROM tx),
days AS (SELECT CAST(event_time AS DATE) AS event_date, count(*) AS day_baskets FROM tx GROUP BY 1),
p AS (
  SELECT a.event_date, [a.item, b.item] AS items, count(*) AS freq
  FROM dt a JOIN dt b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY a.event_date, a.item, b.item
)
SELECT p.event_date, items, freq::BIGINT AS freq, day_baskets::BIGINT AS day_baskets
FROM p JOIN days USING (event_date) WHERE freq >= (day_baskets + 99) // 100
