WITH RECURSIVE {{panel}},
compared AS (SELECT unit_type AS label, treated, post, rent AS outcome FROM rated),
{{double_difference}}, {{inference}}
SELECT label AS unit_type, n, estimate, std_error, p_value, ci_low, ci_high FROM inferred
