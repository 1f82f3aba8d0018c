-- Flow-diagram counts from raw records to final onset groups.
WITH 
  cal AS (
    SELECT row_number() OVER () - 1 AS ordinal, period_name, start_date, end_date FROM period_calendar
  ), calp AS (
    SELECT ordinal, period_name,
      CASE WHEN regexp_full_match(regexp_replace(start_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(regexp_replace(start_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y-%m-%d')::DATE
           WHEN regexp_full_match(regexp_replace(start_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(regexp_replace(start_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y/%m/%d')::DATE END AS s,
      CASE WHEN regexp_full_match(regexp_replace(end_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(regexp_replace(end_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y-%m-%d')::DATE
           WHEN regexp_full_match(regexp_replace(end_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(regexp_replace(end_date, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y/%m/%d')::DATE END AS e
    FROM cal
  ), link AS (
    SELECT b.row_id, arg_max(c.period_name, c.ordinal) AS period, arg_max(c.s, c.ordinal) AS s, arg_max(c.e, c.ordinal) AS e
    FROM birth_records b JOIN calp c ON c.s IS NOT NULL AND c.e IS NOT NULL
      AND b.delivery_time >= CAST(c.s AS TIMESTAMP) AND b.delivery_time <= CAST(c.e AS TIMESTAMP)
    GROUP BY b.row_id
  ),
  lab AS (
    SELECT row_id, CASE WHEN ind THEN 'non_spontaneous_or_induction' WHEN sg THEN 'spontaneous_labor' END AS onset,
           CAST(CASE WHEN ind AND sg THEN 1 ELSE 0 END AS BIGINT) AS review
    FROM (SELECT row_id, (coalesce(v = 0, false) OR contains(p, '引產')) AS ind, (coalesce(v = 1, false) OR (contains(p, '陣痛') OR contains(p, '破水') OR contains(p, '現血'))) AS sg
          FROM (SELECT row_id, p, CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(p AS DOUBLE) END AS v FROM (SELECT row_id, regexp_replace(coalesce(pgadm, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p FROM birth_records)))
  ), mode AS (
  SELECT row_id, a_s_5, t, v,
    CASE WHEN coalesce(v = 0, false) OR t IN ('C/S', 'CS') THEN 'CS'
         WHEN coalesce(v = 1, false) OR t = 'NSD' THEN 'NSD'
         WHEN coalesce(v = 2, false) OR t = 'VED' THEN 'VED'
         WHEN coalesce(v = 3, false) OR t = 'VBAC' THEN 'VBAC' END AS g
  FROM (SELECT row_id, a_s_5, t, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(t AS DOUBLE) END AS v FROM (SELECT row_id, a_s_5, upper(regexp_replace(deliver_mode, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM birth_records))
),
  v03 AS (
    SELECT b.*, lab.onset, lab.review, mode.g AS mode_final, CAST(CASE WHEN mode.g IS NOT NULL THEN mode.g = 'CS' END AS BIGINT) AS cs,
           link.period
    FROM birth_records b JOIN lab USING (row_id) JOIN mode USING (row_id) LEFT JOIN link USING (row_id)
  ),
  periods AS (SELECT ordinal, period_name AS period FROM cal),
  cohort AS (SELECT * FROM v03 WHERE period = 'restricted_period'),
  s AS (
    SELECT 0 AS ordinal, 'raw' AS stage, (SELECT count(*) FROM birth_records) AS count UNION ALL
    SELECT 1, 'eligible', (SELECT count(*) FROM cohort) UNION ALL
    SELECT 2, 'final', (SELECT count(*) FROM cohort) UNION ALL
    SELECT 3, 'review_flagged', (SELECT count(*) FROM cohort WHERE review = 1) UNION ALL
    SELECT 4, 'spontaneous_labor', (SELECT count(*) FROM cohort WHERE onset = 'spontaneous_labor') UNION ALL
    SELECT 5, 'non_spontaneous_or_induction', (SELECT count(*) FROM cohort WHERE onset = 'non_spontaneous_or_induction') UNION ALL
    SELECT 6, 'unclassified', (SELECT count(*) FROM cohort WHERE onset IS NULL)
  )
SELECT CAST(ordinal AS BIGINT) AS ordinal, stage, CAST(count AS BIGINT) AS count FROM s
WHERE ordinal < 4 OR count > 0 ORDER BY ordinal
