-- The rows of "estimates" with their t test and 95% interval, the critical value by bisection.
bisection(df, below, width) AS (
    SELECT DISTINCT df, CAST(0 AS DOUBLE), CAST(8 AS DOUBLE) FROM estimates WHERE df > 0
    UNION ALL
    SELECT df, CASE WHEN {{student_tails}} > 0.05 THEN t ELSE below END, width / 2
    FROM (SELECT *, below + width AS t FROM bisection WHERE width > 1e-11)
),
inferred AS (
    SELECT *, t AS t_value, {{student_tails}} AS p_value,
           estimate - critical * std_error AS ci_low, estimate + critical * std_error AS ci_high
    FROM (SELECT *, estimate / nullif(std_error, 0) AS t FROM estimates)
    LEFT JOIN (SELECT df, max(below) AS critical FROM bisection GROUP BY 1) USING (df)
)
