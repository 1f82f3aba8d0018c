-- Base onset label: symptom words, else a stated induction reason, else uncertain.
WITH t AS (
  SELECT row_id, regexp_replace(coalesce(pgadm, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p, regexp_replace(coalesce(reason_of_induction, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS r FROM birth_records
), f AS (
  SELECT row_id, (contains(p, '陣痛') OR contains(p, '破水') OR contains(p, '現血')) AS s, r NOT IN ('', 'NA', '<MISSING>') AS rr FROM t
)
SELECT row_id,
  CASE WHEN s THEN 'spontaneous_labor' WHEN rr THEN 'non_spontaneous_or_induction' ELSE 'uncertain' END AS LABOR_ONSET_GROUP,
  CASE WHEN s THEN 'pgadm_labor_symptom' WHEN rr THEN 'reason_of_induction_present' ELSE 'no_symptom_no_reason' END AS LABOR_ONSET_RULE_SOURCE,
  CAST(CASE WHEN NOT s AND NOT rr THEN 1 ELSE 0 END AS BIGINT) AS FLAG_LABOR_ONSET_UNCERTAIN
FROM f ORDER BY row_id
