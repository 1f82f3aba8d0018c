-- Decimal gestation and second stage without the -1 code (interim) or any negative (final).
SELECT row_id, gestat_week + gestat_day / 7.0 AS GESTAT_WEEKS_DECIMAL,
  CASE WHEN CASE WHEN NOT isnan(stage2_mins) THEN stage2_mins END <> -1 THEN stage2_mins END AS STAGE2_MINS_CLEAN,
  CASE WHEN CASE WHEN NOT isnan(stage2_mins) THEN stage2_mins END >= 0 THEN stage2_mins END AS STAGE2_MINS_CLEAN_FINAL
FROM birth_records ORDER BY row_id
