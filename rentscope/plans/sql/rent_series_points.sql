WITH {{rent_responses}}
SELECT response_id, point_position, geo_id, structure_code, unit_id,
       date_text AS reference_period, year(day) AS year, rent AS avg_rent_cad,
       CASE WHEN json_type(point, '$.symbolCode') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(point, '$.symbolCode') AS INT) END AS symbol_code
FROM rent_points
