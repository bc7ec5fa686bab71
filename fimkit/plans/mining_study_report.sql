-- Frequent items and pairs of detector events and of product listings at five supports.
WITH raw AS (
  SELECT 'collisions' AS dataset, rid, feature, x
  FROM (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM collisions) ON COLUMNS('^f[0-9]+$') INTO NAME feature VALUE x)
  UNION ALL
  SELECT 'products', rid, feature, x::DOUBLE
  FROM (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM product_features) ON COLUMNS('^feat_[0-9]+$') INTO NAME feature VALUE x)
), ranked AS (
  SELECT dataset, feature, x, row_number() OVER (PARTITION BY dataset, feature ORDER BY x) AS rn, count(*) OVER (PARTITION BY dataset, feature) AS n
  FROM raw WHERE NOT isnan(x)
), deciles AS (
  SELECT dataset, feature, x AS cut FROM ranked, range(1, 10) r(i) WHERE rn = (i * n + 9) // 10
), cuts AS (
  SELECT DISTINCT dataset, feature, cut FROM deciles WHERE dataset = 'collisions'
  UNION ALL
  SELECT dataset, feature, cut FROM deciles WHERE dataset = 'products'
), sizes AS (
  SELECT 'collisions' AS dataset, count(*) AS m FROM collisions UNION ALL SELECT 'products', count(*) FROM product_features
), cells AS (
  SELECT dataset, r.rid, 'f' || i AS feature FROM sizes, range(1, m + 1) r(rid), range(0, 28) f(i) WHERE dataset = 'collisions'
  UNION ALL
  SELECT dataset, r.rid, 'feat_' || i FROM sizes, range(1, m + 1) r(rid), range(1, 94) f(i) WHERE dataset = 'products'
), tx_items AS (
  SELECT c.dataset, c.rid, c.feature || '_q' || count(k.cut) AS item
  FROM cells c
  LEFT JOIN raw v ON v.dataset = c.dataset AND v.rid = c.rid AND v.feature = c.feature
  LEFT JOIN cuts k ON k.dataset = c.dataset AND k.feature = c.feature AND v.x > k.cut
  GROUP BY c.dataset, c.rid, c.feature
), counts AS (
  SELECT dataset, 1 AS k, count(*) AS freq FROM tx_items GROUP BY dataset, item
  UNION ALL
  SELECT a.dataset, 2, count(*) FROM tx_items a JOIN tx_items b ON a.dataset = b.dataset AND a.rid = b.rid AND a.item < b.item
  GROUP BY a.dataset, a.item, b.item
), runs AS (
  SELECT dataset, s / 1000.0 AS min_sup, m, (s * m + 999) // 1000 AS min_count FROM sizes, range(1, 6) r(s)
)
SELECT r.dataset, r.min_sup::DOUBLE AS min_sup, r.m::BIGINT AS m_rows, r.min_count::BIGINT AS min_count,
       count(*) FILTER (k = 1 AND freq >= r.min_count)::BIGINT AS frequent_items,
       count(*) FILTER (k = 2 AND freq >= r.min_count)::BIGINT AS frequent_pairs
FROM runs r LEFT JOIN counts c ON c.dataset = r.dataset
GROUP BY ALL
