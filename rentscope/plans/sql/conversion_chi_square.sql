WITH {{participants}}, {{conversion_tests}}
SELECT experiment_id, a_yes, a_no, b_yes, b_no, min_expected, chi_square, p_value,
       p_value < 0.05 AS significant
FROM conversion_tests
