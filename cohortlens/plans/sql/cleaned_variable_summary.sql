-- Summary statistics of the two cleaned columns.
WITH c AS (SELECT gestat_week + gestat_day / 7.0 AS g, CASE WHEN CASE WHEN NOT isnan(stage2_mins) THEN stage2_mins END <> -1 THEN stage2_mins END AS s FROM birth_records)
SELECT 'GESTAT_WEEKS_DECIMAL' AS "column", CAST(count(g) AS BIGINT) AS non_missing, CAST(count(*) - count(g) AS BIGINT) AS missing,
  min(g) AS min, max(g) AS max, avg(g) AS mean, median(g) AS median FROM c
UNION ALL
SELECT 'STAGE2_MINS_CLEAN', CAST(count(s) AS BIGINT), CAST(count(*) - count(s) AS BIGINT), min(s), max(s), avg(s), median(s) FROM c
