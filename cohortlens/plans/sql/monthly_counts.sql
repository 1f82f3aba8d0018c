-- Rows per month of birth, with one NULL-month row for missing times.
SELECT strftime(delivery_time, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS count
FROM birth_records GROUP BY 1 ORDER BY month NULLS LAST
