WITH {{panel}},
compared AS (
    SELECT label, treated, post, rent AS outcome
    FROM (SELECT DISTINCT geo_id AS label FROM rated WHERE treated = 1)
    JOIN rated ON treated = 0 OR geo_id = label
),
{{double_difference}}
SELECT label AS geo_id, n, estimate, std_error, {{student_tails}} AS p_value
FROM (SELECT *, estimate / std_error AS t FROM estimates)
