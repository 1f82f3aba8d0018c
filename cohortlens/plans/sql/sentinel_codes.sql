-- Counts of each negative second-stage value and whether all negatives are -1.
WITH n AS (SELECT CASE WHEN NOT isnan(stage2_mins) THEN stage2_mins END AS value FROM birth_records),
c AS (SELECT value, count(*) AS count FROM n WHERE value < 0 GROUP BY 1)
SELECT value, CAST(count AS BIGINT) AS count,
  CAST((SELECT coalesce(sum(count) FILTER (WHERE value = -1), 0) FROM c) AS BIGINT) AS minus_one_count,
  (SELECT coalesce(bool_and(value = -1), true) FROM c) AS all_minus_one
FROM c ORDER BY value
