-- Values outside inclusive plausible bounds, with the first ten by row.
WITH l AS (
  SELECT 0 AS position, 'age' AS "column", 10.0 AS low, 60.0 AS high, row_id, CAST(age AS DOUBLE) AS v, CAST(age AS VARCHAR) AS value FROM birth_records UNION ALL
  SELECT 1 AS position, 'bmi' AS "column", 10.0 AS low, 80.0 AS high, row_id, CAST(bmi AS DOUBLE) AS v, CAST(bmi AS VARCHAR) AS value FROM birth_records UNION ALL
  SELECT 2 AS position, 'stage1_mins' AS "column", 0.0 AS low, 1440.0 AS high, row_id, CAST(stage1_mins AS DOUBLE) AS v, CAST(stage1_mins AS VARCHAR) AS value FROM birth_records UNION ALL
  SELECT 3 AS position, 'stage2_mins' AS "column", 0.0 AS low, 240.0 AS high, row_id, CAST(stage2_mins AS DOUBLE) AS v, CAST(stage2_mins AS VARCHAR) AS value FROM birth_records UNION ALL
  SELECT 4 AS position, 'birth_weight' AS "column", 300.0 AS low, 6000.0 AS high, row_id, CAST(birth_weight AS DOUBLE) AS v, CAST(birth_weight AS VARCHAR) AS value FROM birth_records UNION ALL
  SELECT 5 AS position, 'birth_length' AS "column", 20.0 AS low, 70.0 AS high, row_id, CAST(birth_length AS DOUBLE) AS v, CAST(birth_length AS VARCHAR) AS value FROM birth_records UNION ALL
  SELECT 6 AS position, 'a_s_1' AS "column", 0.0 AS low, 10.0 AS high, row_id, CAST(a_s_1 AS DOUBLE) AS v, CAST(a_s_1 AS VARCHAR) AS value FROM birth_records UNION ALL
  SELECT 7 AS position, 'a_s_5' AS "column", 0.0 AS low, 10.0 AS high, row_id, CAST(a_s_5 AS DOUBLE) AS v, CAST(a_s_5 AS VARCHAR) AS value FROM birth_records
), x AS (SELECT * FROM l WHERE v IS NOT NULL AND NOT isnan(v) AND (v < low OR v > high)),
e AS (SELECT "column", string_agg(value, ', ' ORDER BY row_id) AS examples
      FROM (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY row_id) AS rn FROM x) WHERE rn <= 10 GROUP BY "column")
SELECT x."column", any_value(low) AS low, any_value(high) AS high, CAST(count(*) AS BIGINT) AS violations,
       any_value(e.examples) AS examples
FROM x JOIN e USING ("column") GROUP BY x."column", position ORDER BY position
