-- Day-truncated event date against the two fixed last days.
SELECT row_id,
  CASE WHEN CAST(delivery_time AS DATE) <= DATE '2021-05-16' THEN 'pre_policy_period'
       WHEN CAST(delivery_time AS DATE) <= DATE '2023-03-19' THEN 'strict_covid_policy_period'
       WHEN delivery_time IS NOT NULL THEN 'policy_relaxation_period' END AS period_recomputed
FROM birth_records ORDER BY row_id
