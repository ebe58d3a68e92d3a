WITH RECURSIVE {{panel}},
compared AS (
    SELECT year AS label, treated, 1 AS post, rent AS outcome FROM two_bedroom WHERE year != 2017
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT year) FROM two_bedroom WHERE year != 2017)),
           treated, 0, rent
    FROM two_bedroom WHERE year = 2017
),
{{double_difference}}, {{inference}}
SELECT label AS year, label - 2018 AS years_since_policy, n,
       estimate, std_error, p_value, ci_low, ci_high
FROM inferred
