-- Per experiment: the lift in time on page and the pooled t test.
time_tests AS (
    SELECT *, {{student_tails}} AS p_value
    FROM (SELECT *, mean_b - mean_a AS lift, 1.96 * sqrt(var_a / n_a + var_b / n_b) AS margin,
                 lift / nullif(sqrt(((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2)), 0)
                     AS effect_size,
                 -effect_size * sqrt(n_a * n_b / (n_a + n_b)) AS t,
                 CASE WHEN t IS NOT NULL THEN n_a + n_b - 2 END AS df
          FROM (SELECT experiment_id,
                       count(*) FILTER (WHERE arm = 'A') AS n_a,
                       count(*) FILTER (WHERE arm = 'B') AS n_b,
                       avg(time_on_page) FILTER (WHERE arm = 'A') AS mean_a,
                       avg(time_on_page) FILTER (WHERE arm = 'B') AS mean_b,
                       var_samp(time_on_page) FILTER (WHERE arm = 'A') AS var_a,
                       var_samp(time_on_page) FILTER (WHERE arm = 'B') AS var_b
                FROM visits GROUP BY 1))
)
