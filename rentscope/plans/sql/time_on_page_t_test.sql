WITH {{participants}}, {{time_tests}}
SELECT experiment_id, n_a, n_b, t AS t_value, df, p_value, p_value < 0.05 AS significant
FROM time_tests
