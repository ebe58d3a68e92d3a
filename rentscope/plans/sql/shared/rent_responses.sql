-- Distinct rent responses, the successful ones among them, and their data points.
rent_bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM series_responses
),
rent_successes AS (
    SELECT *, row_number() OVER (PARTITION BY geo_id, structure_code, unit_id
                                 ORDER BY fetched_at DESC, response_id DESC) AS recency
    FROM rent_bodies
    WHERE http_status = 200 AND json_extract_string(doc, '$[0].status') = 'SUCCESS'
),
rent_points AS (
    SELECT *, {{valid_date}} AS day, CAST({{numeral}} AS DOUBLE) AS rent
    FROM (SELECT *, json_extract_string(point, '$.refPer') AS date_text,
                 json_extract(point, '$.value') AS raw_value
          FROM (SELECT * EXCLUDE (body, doc, listed), unnest(listed) AS point,
                       generate_subscripts(listed, 1) AS point_position
                FROM (SELECT *, json_extract(doc, '$[0].object.vectorDataPoint[*]') AS listed
                      FROM rent_successes)))
)
