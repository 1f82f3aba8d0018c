-- Repeated non-NULL values in each identifier column.
WITH v AS (
  SELECT 'parto_no' AS "column", parto_no AS value FROM birth_records UNION ALL
  SELECT 'baby_no', baby_no FROM birth_records UNION ALL
  SELECT 'chart', chart FROM birth_records UNION ALL
  SELECT 'acc_no', acc_no FROM birth_records
)
SELECT "column", value, CAST(count(*) AS BIGINT) AS duplicate_count FROM v WHERE value IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1 ORDER BY "column", duplicate_count DESC, value
