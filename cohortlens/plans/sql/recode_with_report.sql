-- Each observed raw mode with its base group, count and share of all rows.
WITH m AS (
  SELECT deliver_mode AS raw_value,
    CASE WHEN regexp_replace(deliver_mode, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'NSD' THEN 'NSD' WHEN regexp_replace(deliver_mode, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = 'VED' THEN 'VED'
         WHEN regexp_replace(deliver_mode, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('C/S', 'CS') THEN 'CS' ELSE 'other_or_uncertain' END AS mode_group
  FROM birth_records
)
SELECT raw_value, mode_group, CAST(count(*) AS BIGINT) AS count, count(*) / (SELECT count(*) FROM birth_records) AS share
FROM m GROUP BY ALL ORDER BY count DESC, raw_value NULLS LAST
