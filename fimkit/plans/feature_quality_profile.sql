-- Rows, nulls, NaN, distinct valid values, minimum and maximum per detector feature.
WITH v AS (
  SELECT unnest(['f0', 'f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8', 'f9', 'f10', 'f11', 'f12', 'f13', 'f14', 'f15', 'f16', 'f17', 'f18', 'f19', 'f20', 'f21', 'f22', 'f23', 'f24', 'f25', 'f26', 'f27']) AS feature, unnest([f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13, f14, f15, f16, f17, f18, f19, f20, f21, f22, f23, f24, f25, f26, f27]) AS x FROM collisions
)
SELECT feature, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE x IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE isnan(x))::BIGINT AS nans,
       count(DISTINCT x + 0.0) FILTER (WHERE NOT isnan(x))::BIGINT AS distinct_values,
       min(x) FILTER (WHERE NOT isnan(x)) AS min_value,
       max(x) FILTER (WHERE NOT isnan(x)) AS max_value
FROM v GROUP BY feature
