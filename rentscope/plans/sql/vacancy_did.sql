WITH {{reports}},
compared AS (
    SELECT 'all' AS label, CAST(province_code = 'BC' AS INT) AS treated,
           CAST(obs_year >= 2018 AS INT) AS post, vacancy_rate AS outcome
    FROM listed_reports
    WHERE age = 1 AND property_type = '2-Bedroom' AND province_code IN ('BC', 'ON')
      AND vacancy_rate BETWEEN 0 AND 100
),
{{double_difference}}
SELECT count(*) AS n,
       avg(outcome) FILTER (WHERE treated = 0 AND post = 0) AS control_pre,
       avg(outcome) FILTER (WHERE treated = 0 AND post = 1) AS control_post,
       avg(outcome) FILTER (WHERE treated = 1 AND post = 0) AS treated_pre,
       avg(outcome) FILTER (WHERE treated = 1 AND post = 1) AS treated_post,
       (SELECT estimate FROM estimates) AS estimate, (SELECT std_error FROM estimates) AS std_error
FROM compared
