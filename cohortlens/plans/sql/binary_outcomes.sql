-- Cesarean, operative and vaginal indicators from the final mode; low five-minute Apgar.
WITH m AS (
  SELECT row_id, a_s_5, t, v,
    CASE WHEN coalesce(v = 0, false) OR t IN ('C/S', 'CS') THEN 'CS'
         WHEN coalesce(v = 1, false) OR t = 'NSD' THEN 'NSD'
         WHEN coalesce(v = 2, false) OR t = 'VED' THEN 'VED'
         WHEN coalesce(v = 3, false) OR t = 'VBAC' THEN 'VBAC' END AS g
  FROM (SELECT row_id, a_s_5, t, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(t AS DOUBLE) END AS v FROM (SELECT row_id, a_s_5, upper(regexp_replace(deliver_mode, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM birth_records))
)
SELECT row_id,
  CAST(CASE WHEN g IS NOT NULL THEN g = 'CS' END AS BIGINT) AS CS_BINARY_FINAL,
  CAST(CASE WHEN g IS NOT NULL THEN g IN ('CS', 'VED') END AS BIGINT) AS OPERATIVE_DELIVERY_BINARY_FINAL,
  CAST(CASE WHEN g IS NOT NULL THEN g IN ('NSD', 'VED', 'VBAC') END AS BIGINT) AS VAGINAL_BIRTH_BINARY_FINAL,
  CAST(CASE WHEN a_s_5 IS NOT NULL THEN a_s_5 < 7 END AS BIGINT) AS LOW_APGAR_5
FROM m ORDER BY row_id
