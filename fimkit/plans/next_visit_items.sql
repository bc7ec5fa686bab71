-- Items bought on a later visit than another item, by at least 1% of known customers.
WITH latest AS (
  SELECT DISTINCT ON (basket_id) basket_id, items, customer_id, event_time FROM baskets ORDER BY basket_id, version DESC
), bought AS (
  SELECT DISTINCT customer_id, event_time, item
  FROM (SELECT customer_id, event_time, unnest(items) AS item FROM latest WHERE customer_id IS NOT NULL) WHERE item IS NOT NULL
), shown AS (
  SELECT DISTINCT a.customer_id, a.item AS first_item, b.item AS later_item
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.event_time < b.event_time
), least AS (
  SELECT (count(DISTINCT customer_id) + 99) // 100 AS n FROM latest
), buyers AS (SELECT item, count(DISTINCT customer_id) AS buyers FROM bought GROUP BY item)
SELECT first_item, later_item, count(*) AS customers, count(*) / any_value(buyers) AS confidence
FROM shown JOIN buyers ON item = first_item
GROUP BY first_item, later_item HAVING count(*) >= (SELECT n FROM least)
