-- Missingness and value changes between raw and cleaned columns.
WITH c AS (
  SELECT CASE WHEN NOT isnan(gestat_days_all) THEN gestat_days_all END AS a1, gestat_week + gestat_day / 7.0 AS b1,
         CASE WHEN NOT isnan(stage2_mins) THEN stage2_mins END AS a2, CASE WHEN CASE WHEN NOT isnan(stage2_mins) THEN stage2_mins END <> -1 THEN stage2_mins END AS b2 FROM birth_records
), p AS (
  SELECT 0 AS o, 'gestat_days_all' AS raw_column, 'GESTAT_WEEKS_DECIMAL' AS clean_column, a1 AS a, b1 AS b FROM c UNION ALL
  SELECT 1, 'stage2_mins', 'STAGE2_MINS_CLEAN', a2, b2 FROM c
)
SELECT raw_column, clean_column, CAST(count(*) FILTER (WHERE a IS NULL) AS BIGINT) AS nulls_before,
  CAST(count(*) FILTER (WHERE b IS NULL) AS BIGINT) AS nulls_after,
  CAST(count(*) FILTER (WHERE b IS NULL) - count(*) FILTER (WHERE a IS NULL) AS BIGINT) AS null_change,
  CAST(count(*) FILTER (WHERE NOT ((a IS NULL AND b IS NULL) OR (a IS NOT NULL AND b IS NOT NULL AND abs(a - b) <= 1e-6 + 1e-5 * abs(b)))) AS BIGINT) AS rows_changed,
  count(*) FILTER (WHERE NOT ((a IS NULL AND b IS NULL) OR (a IS NOT NULL AND b IS NOT NULL AND abs(a - b) <= 1e-6 + 1e-5 * abs(b)))) / count(*) AS changed_share
FROM p GROUP BY raw_column, clean_column, o ORDER BY o
