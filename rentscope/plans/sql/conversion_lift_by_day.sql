WITH {{participants}},
days AS (SELECT DISTINCT experiment_id, CAST(exposed_at AS DATE) AS exposure_date FROM outcomes)
SELECT experiment_id, exposure_date, users_a, users_b, lift,
       lift - margin AS ci_low, lift + margin AS ci_high
FROM (SELECT experiment_id, exposure_date, {{conversion_figures}}
      FROM days JOIN outcomes USING (experiment_id)
      WHERE CAST(exposed_at AS DATE) <= exposure_date GROUP BY 1, 2)
WHERE lift IS NOT NULL
