-- The readable observations of the study period, from all successful rate responses.
rate_successes AS (
    SELECT *, row_number() OVER (PARTITION BY series_id
                                 ORDER BY fetched_at DESC, response_id DESC) AS recency
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM rate_responses)
    WHERE http_status = 200 AND json_type(doc, '$.observations') = 'ARRAY'
),
quoted_rates AS (
    SELECT *, {{valid_date}} AS rate_date, {{numeral}} AS numeral
    FROM (SELECT *, json_extract_string(item, '$.d') AS date_text,
                 json_extract(item, '/' || series_id || '/v') AS raw_value
          FROM (SELECT series_id, recency, unnest(listed) AS item,
                       generate_subscripts(listed, 1) AS item_position
                FROM (SELECT *, json_extract(doc, '$.observations[*]') AS listed
                      FROM rate_successes)))
    WHERE year(rate_date) BETWEEN 2005 AND 2025 AND numeral IS NOT NULL
)
