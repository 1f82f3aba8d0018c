-- Count of decimals after printing to 12 places and stripping trailing zeros; NULL and NaN in one bucket.
WITH v AS (SELECT CASE WHEN NOT isnan(gestat_days_all) THEN gestat_days_all END AS x FROM birth_records),
d AS (SELECT CASE WHEN x IS NOT NULL THEN
        CAST(length(regexp_replace(regexp_extract(printf('%.12f', x), '\.([0-9]*)$', 1), '0+$', '')) AS BIGINT) END AS decimals
      FROM v)
SELECT decimals, CAST(count(*) AS BIGINT) AS count, count(*) / (SELECT count(*) FROM birth_records) AS share
FROM d GROUP BY 1 ORDER BY decimals NULLS LAST
