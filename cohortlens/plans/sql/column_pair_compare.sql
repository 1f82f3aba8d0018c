-- Null-safe comparison of the birth time with its repeated export column.
SELECT 'delivery_time' AS "left", 'delivery_time_1' AS "right",
  CAST(count(*) FILTER (WHERE delivery_time IS DISTINCT FROM delivery_time_1) AS BIGINT) AS differing,
  CAST(count(*) FILTER (WHERE delivery_time IS NULL) AS BIGINT) AS left_null,
  CAST(count(*) FILTER (WHERE delivery_time_1 IS NULL) AS BIGINT) AS right_null,
  CAST(count(*) FILTER (WHERE (delivery_time IS NULL) <> (delivery_time_1 IS NULL)) AS BIGINT) AS one_side_null,
  CAST(count(*) FILTER (WHERE delivery_time IS NULL AND delivery_time_1 IS NULL) AS BIGINT) AS both_null
FROM birth_records
