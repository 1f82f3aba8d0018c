-- Overlapping keyword flags on the raw admission text and induction reason.
WITH f AS (
  SELECT row_id,
    coalesce(contains(pgadm, '陣痛') OR contains(pgadm, '破水') OR contains(pgadm, '現血'), false) AS s,
    coalesce(contains(pgadm, '引產') OR contains(pgadm, '催生') OR contains(pgadm, '誘導') OR contains(pgadm, 'induction')
             OR contains(pgadm, 'Induction'), false) AS i,
    coalesce(reason_of_induction IS NOT NULL AND reason_of_induction <> '', false) AS r,
    coalesce(contains(reason_of_induction, '足月妊娠') OR contains(reason_of_induction, '門診內診')
             OR contains(reason_of_induction, '胎動減少') OR contains(reason_of_induction, '過期妊娠')
             OR contains(reason_of_induction, '胎兒') OR contains(reason_of_induction, '體重')
             OR contains(reason_of_induction, '不適'), false) AS vague
  FROM birth_records
)
SELECT row_id, CAST(s AS BIGINT) AS spontaneous_candidate, CAST(i OR r AS BIGINT) AS induction_candidate,
       CAST((s AND i) OR vague OR NOT (s OR i OR r) AS BIGINT) AS uncertain_candidate
FROM f ORDER BY row_id
