-- Final onset label from the admission text alone; mixed text counts as induction and is flagged.
WITH t AS (
  SELECT row_id, regexp_replace(coalesce(pgadm, ''), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS p FROM birth_records
), n AS (SELECT row_id, p, CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(p AS DOUBLE) END AS v FROM t),
f AS (
  SELECT row_id, (coalesce(v = 0, false) OR contains(p, '引產')) AS ind, (coalesce(v = 1, false) OR (contains(p, '陣痛') OR contains(p, '破水') OR contains(p, '現血'))) AS sg FROM n
)
SELECT row_id,
  CASE WHEN ind THEN 'non_spontaneous_or_induction' WHEN sg THEN 'spontaneous_labor' END AS LABOR_ONSET_GROUP_FINAL,
  CAST(CASE WHEN ind AND sg THEN 1 ELSE 0 END AS BIGINT) AS FLAG_LABOR_ONSET_REQUIRES_REVIEW,
  CASE WHEN ind AND sg THEN 'pgadm_mixed_induction_and_symptom_counted_as_induction'
       WHEN ind THEN 'pgadm_code_0_or_induction_term' WHEN sg THEN 'pgadm_code_1_or_labor_symptom'
       ELSE 'pgadm_no_rule_matched' END AS LABOR_ONSET_GROUP_FINAL_LINEAGE
FROM f ORDER BY row_id
