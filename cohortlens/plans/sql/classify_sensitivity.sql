-- Strict relabelling with the manual-review flag (mixed text stays spontaneous).
WITH t AS (
  SELECT row_id, regexp_replace(coalesce(pgadm, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p, regexp_replace(coalesce(reason_of_induction, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS r FROM birth_records
), f AS (
  SELECT row_id, (contains(p, '陣痛') OR contains(p, '破水') OR contains(p, '現血')) AS s, r NOT IN ('', 'NA', '<MISSING>', 'nan') AS rr,
         (contains(p, '引產') OR contains(p, '催生') OR contains(p, '誘導')) AS ind FROM t
)
SELECT row_id,
  CASE WHEN s THEN 'spontaneous_labor_strict' WHEN rr THEN 'induction_or_non_spontaneous_strict' ELSE 'uncertain' END
    AS LABOR_ONSET_GROUP_SENSITIVITY,
  CAST(CASE WHEN (NOT s AND NOT rr) OR (s AND ind) THEN 1 ELSE 0 END AS BIGINT) AS FLAG_LABOR_ONSET_REQUIRES_REVIEW
FROM f ORDER BY row_id
