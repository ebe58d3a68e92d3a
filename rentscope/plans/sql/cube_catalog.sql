WITH {{cubes}}
SELECT product_id, coalesce(dimension_position, 0) AS dimension_position,
       coalesce(json_extract_string(described, '$.cubeTitleEn'), 'N/A') AS title_en,
       coalesce(json_extract_string(described, '$.cubeTitleFr'), 'N/A') AS title_fr,
       coalesce(json_extract_string(described, '$.cubeStartDate'), 'N/A') AS start_date,
       coalesce(json_extract_string(described, '$.cubeEndDate'), 'N/A') AS end_date,
       coalesce(json_extract_string(described, '$.frequencyCode'), 'N/A') AS frequency,
       CAST(coalesce(json_array_length(described, '$.dimension'), 0) AS INT) AS dimension_count,
       coalesce(json_extract_string(entry, '$.dimensionNameEn'), 'N/A') AS dimension_name,
       CAST(coalesce(json_array_length(entry, '$.member'), 0) AS INT) AS member_count
FROM cubes LEFT JOIN dimensions USING (product_id)
