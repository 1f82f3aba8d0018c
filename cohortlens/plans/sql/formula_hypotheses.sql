-- Residual scores of the total-days and decimal-weeks formulas for the recorded total.
WITH b AS (
  SELECT CASE WHEN NOT isnan(gestat_days_all) THEN gestat_days_all END AS t, CAST(gestat_week AS DOUBLE) AS w, CAST(gestat_day AS DOUBLE) AS d FROM birth_records
), c AS (SELECT * FROM b WHERE t IS NOT NULL AND w IS NOT NULL AND d IS NOT NULL),
s AS (SELECT min(t) AS col_min, max(t) AS col_max, avg(t) AS col_mean, median(t) AS col_median FROM c),
r AS (
  SELECT 'total_days' AS hypothesis, 0 AS o, t - (w * 7 + d) AS res FROM c UNION ALL
  SELECT 'decimal_weeks', 1, t - (w + d / 7.0) FROM c
)
SELECT hypothesis, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE res = 0) AS BIGINT) AS exact_matches,
  CAST(count(*) FILTER (WHERE abs(res) <= 0.001) AS BIGINT) AS close_matches, avg(abs(res)) AS mean_abs_residual,
  max(abs(res)) AS max_abs_residual, any_value(s.col_min) AS col_min, any_value(s.col_max) AS col_max,
  any_value(s.col_mean) AS col_mean, any_value(s.col_median) AS col_median
FROM r, s GROUP BY hypothesis, o ORDER BY o
