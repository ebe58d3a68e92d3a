WITH {{decisions}},
lines AS (
    SELECT experiment_id, decision, 'conversion' AS outcome, rate_a AS value_a, rate_b AS value_b,
           lift, margin, p_value, effect_size
    FROM decisions LEFT JOIN conversion_tests USING (experiment_id)
    UNION ALL
    SELECT experiment_id, decision, 'time_on_page', mean_a, mean_b,
           lift, margin, p_value, effect_size
    FROM decisions LEFT JOIN time_tests USING (experiment_id)
)
SELECT experiment_id, outcome, value_a, value_b, lift, lift - margin AS ci_low,
       lift + margin AS ci_high, lift / nullif(value_a, 0) AS relative_lift, p_value,
       effect_size, {{effect_label}} AS effect_label, decision, p_value < 0.05 AS significant
FROM lines
