-- Count, mean, SD, min, linear-interpolated percentiles and max of every numeric column.
SELECT "column", count, mean, std, min, p01, p05, p25, p50, p75, p95, p99, max FROM (
  SELECT 0 AS position, 'age' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(age AS DOUBLE)) THEN CAST(age AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 1 AS position, 'bh' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(bh AS DOUBLE)) THEN CAST(bh AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 2 AS position, 'bw' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(bw AS DOUBLE)) THEN CAST(bw AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 3 AS position, 'bmi' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(bmi AS DOUBLE)) THEN CAST(bmi AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 4 AS position, 'gravida' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(gravida AS DOUBLE)) THEN CAST(gravida AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 5 AS position, 'para' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(para AS DOUBLE)) THEN CAST(para AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 6 AS position, 'gestat_week' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(gestat_week AS DOUBLE)) THEN CAST(gestat_week AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 7 AS position, 'gestat_day' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(gestat_day AS DOUBLE)) THEN CAST(gestat_day AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 8 AS position, 'gestat_days_all' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(gestat_days_all AS DOUBLE)) THEN CAST(gestat_days_all AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 9 AS position, 'stage1_mins' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(stage1_mins AS DOUBLE)) THEN CAST(stage1_mins AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 10 AS position, 'stage2_mins' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(stage2_mins AS DOUBLE)) THEN CAST(stage2_mins AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 11 AS position, 'birth_weight' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(birth_weight AS DOUBLE)) THEN CAST(birth_weight AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 12 AS position, 'birth_length' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(birth_length AS DOUBLE)) THEN CAST(birth_length AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 13 AS position, 'a_s_1' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(a_s_1 AS DOUBLE)) THEN CAST(a_s_1 AS DOUBLE) END AS x FROM birth_records)
  UNION ALL SELECT 14 AS position, 'a_s_5' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max FROM (SELECT CASE WHEN NOT isnan(CAST(a_s_5 AS DOUBLE)) THEN CAST(a_s_5 AS DOUBLE) END AS x FROM birth_records)
) ORDER BY position
