WITH {{rent_responses}}
SELECT geo_id, unit_id, city_name, type_name,
       geo_id || '.3.' || unit_id || repeat('.0', 7) AS coordinate,
       (SELECT count(*) FROM rent_bodies r
        WHERE (r.geo_id, r.unit_id, r.structure_code) = (w.geo_id, w.unit_id, 3)) AS attempts,
       fetched_at AS last_success, fetched_at IS NULL AS needs_fetch
FROM (SELECT geo_id, city_name, unnest((SELECT list(unit_types) FROM unit_types), recursive := true)
      FROM cities) w
LEFT JOIN (SELECT * FROM rent_successes WHERE structure_code = 3 AND recency = 1)
    USING (geo_id, unit_id)
