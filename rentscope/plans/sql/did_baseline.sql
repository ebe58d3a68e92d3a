WITH RECURSIVE {{panel}}, {{regressions}}, {{inference}}
SELECT term, n, estimate, std_error, t_value, p_value, ci_low, ci_high
FROM inferred WHERE model = 'baseline'
