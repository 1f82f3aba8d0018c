-- Zero-filled rows per listed year.
WITH y AS (SELECT * FROM (VALUES (2021), (2022), (2023)) v(year))
SELECT CAST(y.year AS BIGINT) AS year, CAST(count(b.row_id) AS BIGINT) AS count
FROM y LEFT JOIN birth_records b ON year(b.delivery_time) = y.year GROUP BY y.year ORDER BY y.year
