-- One-consequent rules from basket itemsets of two or three items at support 0.005.
WITH latest AS (
  SELECT DISTINCT ON (basket_id) basket_id, items AS raw, customer_id, store_id, event_time
  FROM baskets ORDER BY basket_id, version DESC
), tx AS (
  SELECT basket_id, list_sort(list_distinct(list_filter(coalesce(raw, []::VARCHAR[]), lambda x: x IS NOT NULL))) AS items
  FROM latest
), tx_items AS (SELECT basket_id, unnest(items) AS item FROM tx), m AS (SELECT count(*) AS m FROM tx), c AS (
  SELECT [a.item] AS items, count(*) AS freq FROM tx_items a GROUP BY a.item
  UNION ALL
  SELECT [a.item, b.item], count(*) FROM tx_items a JOIN tx_items b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY a.item, b.item
  UNION ALL
  SELECT [a.item, b.item, c.item], count(*)
  FROM tx_items a JOIN tx_items b ON a.basket_id = b.basket_id AND a.item < b.item
  JOIN tx_items c ON c.basket_id = a.basket_id AND b.item < c.item
  GROUP BY a.item, b.item, c.item
), f AS (SELECT * FROM c WHERE freq >= (SELECT (5 * m + 999) // 1000 FROM m)),
r AS (SELECT items, freq, unnest(items) AS consequent FROM f WHERE len(items) >= 2)
SELECT list_filter(r.items, lambda x: x <> r.consequent) AS antecedent, r.consequent, r.freq::BIGINT AS freq,
       r.freq / fa.freq AS confidence, (r.freq / fa.freq) / (fc.freq / (SELECT m FROM m)) AS lift,
       r.freq / (SELECT m FROM m) AS support
FROM r JOIN f fa ON fa.items = list_filter(r.items, lambda x: x <> r.consequent) JOIN f fc ON fc.items = [r.consequent]
