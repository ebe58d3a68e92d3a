WITH {{panel}},
early AS (SELECT * FROM rated WHERE year < 2018),
compared AS (
    SELECT label, treated, CAST(year >= label AS INT) AS post, rent AS outcome
    FROM (SELECT *, unnest((SELECT list_sort(list(DISTINCT year))[2:] FROM early)) AS label
          FROM early)
),
{{double_difference}}
SELECT label AS placebo_year, n, estimate, std_error, {{student_tails}} AS p_value
FROM (SELECT *, estimate / std_error AS t FROM estimates)
