WITH {{participants}}
SELECT experiment_id, province_code, users_a, users_b, lift,
       lift - margin AS ci_low, lift + margin AS ci_high
FROM (SELECT experiment_id, province_code, {{conversion_figures}}
      FROM outcomes JOIN cities USING (geo_id) GROUP BY 1, 2)
WHERE lift IS NOT NULL
