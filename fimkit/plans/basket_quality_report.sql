-- Raw basket row checks: copies, revisions, null or empty lists, repeats, null, non-canonical and unknown codes.
WITH el AS (SELECT unnest(items) AS e FROM baskets)
SELECT count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT basket_id, version FROM baskets)))::BIGINT AS copy_rows,
       count(*) FILTER (WHERE version > 1)::BIGINT AS revision_rows,
       count(*) FILTER (WHERE items IS NULL)::BIGINT AS null_item_lists,
       count(*) FILTER (WHERE len(items) = 0)::BIGINT AS empty_item_lists,
       count(*) FILTER (WHERE len(list_distinct(items)) < len(list_filter(items, lambda x: x IS NOT NULL)))::BIGINT AS rows_with_repeats,
       (SELECT count(*) FROM el WHERE e IS NULL)::BIGINT AS null_elements,
       (SELECT count(*) FROM el WHERE e IS NOT NULL AND NOT regexp_full_match(e, 'SKU-[0-9]{6}'))::BIGINT AS noncanonical_elements,
       (SELECT count(*) FROM el WHERE e IS NOT NULL AND e NOT IN (SELECT sku FROM sku_catalog))::BIGINT AS unknown_elements
FROM baskets
