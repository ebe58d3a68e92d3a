{{participants}}, {{conversion_tests}}, {{time_tests}},
decisions AS (
    SELECT experiment_id, users, c.lift AS conversion_lift, c.lift - c.margin AS lift_low,
           c.p_value AS conversion_p, c.effect_size AS cohens_h,
           v.lift AS time_lift, v.p_value AS time_p, v.effect_size AS cohens_d,
           CASE WHEN conversion_p < 0.05 AND time_p < 0.05 AND lift_low > 0 AND time_lift > 0
                THEN 'ship' ELSE 'hold' END AS decision
    FROM (SELECT experiment_id, count(*) AS users FROM participants GROUP BY 1)
    LEFT JOIN conversion_tests c USING (experiment_id) LEFT JOIN time_tests v USING (experiment_id)
)
