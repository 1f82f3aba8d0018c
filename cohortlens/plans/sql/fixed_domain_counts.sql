-- Zero-filled counts of the upper-cased, stripped mode over declared levels.
WITH d AS (SELECT * FROM (VALUES (0, 'CS'), (1, 'NSD'), (2, 'VED'), (3, 'VBAC')) v(ordinal, level)),
c AS (SELECT upper(regexp_replace(deliver_mode, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS level, count(*) AS n FROM birth_records GROUP BY 1)
SELECT CAST(d.ordinal AS BIGINT) AS ordinal, d.level, CAST(coalesce(c.n, 0) AS BIGINT) AS count,
       coalesce(c.n, 0) / (SELECT count(*) FROM birth_records) AS pct
FROM d LEFT JOIN c ON c.level = d.level ORDER BY d.ordinal
