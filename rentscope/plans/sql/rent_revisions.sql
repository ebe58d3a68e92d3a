WITH {{rent_responses}},
dated AS (
    SELECT geo_id, structure_code, unit_id, day AS reference_period, recency, rent
    FROM rent_points
    SEMI JOIN (SELECT * FROM rent_successes WHERE recency = 2)
        USING (geo_id, structure_code, unit_id)
    WHERE day IS NOT NULL
    QUALIFY point_position = max(point_position) OVER (PARTITION BY response_id, day)
)
SELECT geo_id, structure_code, unit_id, reference_period,
       CASE WHEN older.recency IS NULL THEN 'added' WHEN newer.recency IS NULL THEN 'dropped'
            ELSE 'revised' END AS change,
       older.rent AS old_value, newer.rent AS new_value
FROM (SELECT * FROM dated WHERE recency = 2) older
FULL JOIN (SELECT * FROM dated WHERE recency = 1) newer
    USING (geo_id, structure_code, unit_id, reference_period)
WHERE change != 'revised' OR old_value IS DISTINCT FROM new_value
