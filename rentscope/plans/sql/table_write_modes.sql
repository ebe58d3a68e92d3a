SELECT 1 AS step, 'fail' AS write_mode, true AS written, count(*) AS row_count,
       count(DISTINCT geo_id) AS geo_ids
FROM annual_rents WHERE year(reference_period) < 2018
UNION ALL SELECT 2, 'append', true, count(*), count(DISTINCT geo_id) FROM annual_rents
UNION ALL SELECT 3, 'fail', false, count(*), count(DISTINCT geo_id) FROM annual_rents
UNION ALL
SELECT 4, 'replace', true, count(*), count(DISTINCT geo_id)
FROM annual_rents WHERE unit_type = '2-Bedroom'
