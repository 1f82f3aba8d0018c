-- Calendar rows with parsed bounds, usability and linked record counts.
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
  )
SELECT CAST(c.ordinal AS BIGINT) AS ordinal, c.period_name, c.s AS start, c.e AS "end",
  c.s IS NOT NULL AND c.e IS NOT NULL AS usable,
  CAST((SELECT count(*) FROM link WHERE link.period = c.period_name) AS BIGINT) AS assigned
FROM calp c ORDER BY c.ordinal
