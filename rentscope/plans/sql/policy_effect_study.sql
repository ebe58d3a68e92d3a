WITH RECURSIVE {{panel}}, {{regressions}}, {{inference}}
SELECT model, n, (SELECT count(*) FROM (SELECT DISTINCT * FROM annual_rents)) - n AS excluded,
       estimate, std_error, p_value, ci_low, ci_high
FROM inferred WHERE term = 'treated_post'
