WITH {{participants}}, {{time_tests}}
SELECT experiment_id, mean_a, mean_b, lift, lift - margin AS ci_low, lift + margin AS ci_high,
       lift / nullif(mean_a, 0) AS relative_lift, effect_size AS cohens_d,
       {{effect_label}} AS effect_label
FROM time_tests WHERE n_a >= 2 AND n_b >= 2
