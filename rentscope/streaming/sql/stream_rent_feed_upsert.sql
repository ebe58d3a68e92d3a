WITH {{rent_responses}}
SELECT geo_id, unit_id, day AS reference_period, response_id, rent AS avg_rent_cad
FROM rent_points WHERE structure_code = 3 AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY geo_id, unit_id, day
                           ORDER BY recency, point_position DESC) = 1
