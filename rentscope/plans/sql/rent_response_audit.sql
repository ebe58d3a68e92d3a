WITH {{rent_responses}},
judged AS (
    SELECT *, coalesce(json_array_length(doc, '$[0].object.vectorDataPoint'), 0) AS listed,
           CASE WHEN http_status IS NULL THEN 'no_reply'
                WHEN http_status != 200 THEN 'http_error'
                WHEN coalesce(json_array_length(doc), 0) = 0 THEN 'malformed'
                WHEN json_extract_string(doc, '$[0].status') IS DISTINCT FROM 'SUCCESS'
                    THEN 'refused'
                WHEN listed = 0 THEN 'empty'
                ELSE 'ok' END AS outcome
    FROM rent_bodies
)
SELECT strftime(fetched_at, '%Y-%m') AS fetch_month, outcome, count(*) AS responses,
       count(DISTINCT (geo_id, structure_code, unit_id)) AS series,
       CAST(sum(CASE WHEN outcome = 'ok' THEN listed ELSE 0 END) AS BIGINT) AS points
FROM judged GROUP BY 1, 2
