-- Exact decile cuts of every detector feature with repeats removed, renumbered from 1.
WITH v AS (
  SELECT feature, x FROM (UNPIVOT (SELECT * FROM collisions) ON COLUMNS('^f[0-9]+$') INTO NAME feature VALUE x)
  WHERE NOT isnan(x)
), ranked AS (
  SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS rn, count(*) OVER (PARTITION BY feature) AS n
  FROM v
), cuts AS (
  SELECT DISTINCT feature, x AS cut FROM ranked, range(1, 10) r(i) WHERE rn = (i * n + 9) // 10
)
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY cut)::INTEGER AS cut_index, cut FROM cuts
