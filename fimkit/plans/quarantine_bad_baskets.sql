-- Every basket revision with each problem that applies to it.
WITH revs AS (SELECT DISTINCT basket_id, version, items FROM baskets),
el AS (SELECT basket_id, version, unnest(items) AS e FROM revs)
SELECT basket_id, version, 'null_items' AS reason FROM revs WHERE items IS NULL
UNION ALL SELECT basket_id, version, 'empty_items' FROM revs WHERE len(items) = 0
UNION ALL SELECT DISTINCT basket_id, version, 'null_element' FROM el WHERE e IS NULL
UNION ALL SELECT DISTINCT basket_id, version, 'noncanonical_code' FROM el
  WHERE e IS NOT NULL AND NOT regexp_full_match(e, 'SKU-[0-9]{6}')
UNION ALL SELECT DISTINCT basket_id, version, 'unknown_code' FROM el
  WHERE e IS NOT NULL AND e NOT IN (SELECT sku FROM sku_catalog)
