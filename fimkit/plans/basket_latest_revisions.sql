-- Each basket's highest-version row, all columns unchanged.
SELECT DISTINCT ON (basket_id) basket_id, version, customer_id, store_id, event_time, ingested_at, items
FROM baskets ORDER BY basket_id, version DESC
