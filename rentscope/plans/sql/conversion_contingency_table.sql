WITH {{participants}}, {{conversion_tests}}
SELECT experiment_id, unnest(['A', 'A', 'B', 'B']) AS arm, unnest([1, 0, 1, 0]) AS converted,
       unnest([a_yes, a_no, b_yes, b_no]) AS observed, unnest(expected) AS expected
FROM conversion_tests
