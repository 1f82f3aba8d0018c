-- Unit of the total gestation column and rows that disagree with weeks and days.
WITH b AS (
  SELECT row_id, CASE WHEN NOT isnan(gestat_days_all) THEN gestat_days_all END AS t, CAST(gestat_week AS DOUBLE) AS w, CAST(gestat_day AS DOUBLE) AS d
  FROM birth_records
), u AS (SELECT CASE WHEN max(t) < 100 THEN 'weeks' ELSE 'days' END AS unit FROM b),
c AS (
  SELECT row_id, CASE WHEN u.unit = 'weeks' THEN NOT (abs(t - (w + d / 7.0)) <= 0.001 + 1e-5 * abs(w + d / 7.0))
                      ELSE t <> w * 7 + d END AS bad
  FROM b, u WHERE t IS NOT NULL AND w IS NOT NULL AND d IS NOT NULL
)
SELECT (SELECT unit FROM u) AS unit, CAST(count(*) AS BIGINT) AS complete_rows,
  CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS mismatches,
  (SELECT string_agg(CAST(row_id AS VARCHAR), ', ' ORDER BY row_id)
     FROM (SELECT row_id FROM c WHERE bad ORDER BY row_id LIMIT 10)) AS examples
FROM c
