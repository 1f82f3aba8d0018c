-- 1 when the chart value (NULL shared) occurs on more than one row.
SELECT row_id, CAST(count(*) OVER (PARTITION BY chart) > 1 AS BIGINT) AS FLAG_DUPLICATE_CHART
FROM birth_records ORDER BY row_id
