WITH RECURSIVE {{mart}},
rated AS (
    SELECT treatment_group AS treated, CAST(year >= 2018 AS INT) AS post,
           avg_rent_cad AS rent, avg_policy_rate AS rate
    FROM mart WHERE treated IN (0, 1) AND rent IS NOT NULL AND rate IS NOT NULL
),
{{regressions}}, {{inference}}
SELECT model, n, estimate, std_error, p_value, ci_low, ci_high
FROM inferred WHERE term = 'treated_post'
