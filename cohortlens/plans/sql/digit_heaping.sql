-- Multiples of round divisors and clock-like readings among first stages above a day.
WITH e AS (SELECT CASE WHEN NOT isnan(stage1_mins) THEN stage1_mins END AS v FROM birth_records),
x AS (SELECT v FROM e WHERE v > 1440),
d AS (SELECT * FROM (VALUES (5), (10), (15), (30), (60)) t(divisor)),
h AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE v >= 0 AND v = floor(v) AND v % 100 <= 59 AND floor(v / 100) <= 99) AS hhmm FROM x)
SELECT CAST(d.divisor AS BIGINT) AS divisor, CAST(h.rows AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM x WHERE x.v % d.divisor = 0) AS BIGINT) AS multiples,
  (SELECT count(*) FROM x WHERE x.v % d.divisor = 0) = h.rows AS all_multiples,
  CAST(h.hhmm AS BIGINT) AS hhmm_like, CASE WHEN h.rows > 0 THEN h.hhmm / h.rows END AS hhmm_share
FROM d, h ORDER BY d.divisor
