WITH {{participants}}, {{conversion_tests}}
SELECT experiment_id, p_value, min(p_value * tests / place) OVER (ORDER BY place DESC) AS q_value,
       q_value < 0.05 AS discovery
FROM (SELECT *, count(*) OVER () AS tests, row_number() OVER (ORDER BY p_value) AS place
      FROM conversion_tests WHERE p_value IS NOT NULL)
