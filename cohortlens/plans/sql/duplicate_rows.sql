-- Members of each set of records identical in every column but row_id (NULL = NULL, NaN = NaN).
SELECT row_id, group_size, first_row_id FROM (
  SELECT row_id, CAST(count(*) OVER w AS BIGINT) AS group_size, min(row_id) OVER w AS first_row_id
  FROM birth_records WINDOW w AS (PARTITION BY parto_no, baby_no, chart, acc_no, age, bh, bw, bmi, marriage, education, gravida, para, gestat_week, gestat_day, gestat_days_all, pgadm, reason_of_induction, deliver_mode, delivery_time, delivery_time_1, cervix10_time, stage1_mins, stage2_mins, birth_weight, birth_length, a_s_1, a_s_5, epa_timing, epa_time, pain, proc_tpale4a, drug_mtmps, drug_mioxy, diag_2, diag_3, diag_highrisk)
) WHERE group_size > 1 ORDER BY first_row_id, row_id
