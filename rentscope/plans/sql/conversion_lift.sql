WITH {{participants}}
SELECT experiment_id, rate_a, rate_b, lift, lift - margin AS ci_low, lift + margin AS ci_high,
       lift / nullif(rate_a, 0) AS relative_lift, effect_size AS cohens_h,
       {{effect_label}} AS effect_label
FROM (SELECT experiment_id, {{conversion_figures}} FROM outcomes GROUP BY 1)
WHERE lift IS NOT NULL
