-- The newest successful description of each cube, its dimensions and their members.
cubes AS (
    SELECT product_id, json_extract(doc, '$[0].object') AS described
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM cube_responses)
    WHERE http_status = 200 AND json_extract_string(doc, '$[0].status') = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY fetched_at DESC, response_id DESC) = 1
),
dimensions AS (
    SELECT product_id, unnest(listed) AS entry, generate_subscripts(listed, 1) AS dimension_position
    FROM (SELECT product_id, json_extract(described, '$.dimension[*]') AS listed FROM cubes)
),
members AS (
    SELECT product_id, dimension_position, generate_subscripts(listed, 1) AS member_position,
           dimension_name,
           TRY_CAST(json_extract_string(unnest(listed), '$.memberId') AS BIGINT) AS member_id,
           json_extract_string(unnest(listed), '$.memberNameEn') AS member_name
    FROM (SELECT product_id, dimension_position, json_extract(entry, '$.member[*]') AS listed,
                 coalesce(json_extract_string(entry, '$.dimensionNameEn'), 'N/A') AS dimension_name
          FROM dimensions)
)
