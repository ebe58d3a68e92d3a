WITH delivered AS (
    SELECT geo_id, unit_id, year(reference_period) AS year,
           coalesce(bool_or(isfinite(avg_rent_cad)), false) AS has_rent
    FROM annual_rents GROUP BY 1, 2, 3
),
planned AS (
    SELECT *, unnest(range(2010, 2025)) AS year
    FROM (SELECT geo_id, unnest((SELECT list(unit_id) FROM unit_types)) AS unit_id FROM cities)
)
SELECT geo_id, unit_id, count(has_rent) AS years_present,
       count(*) FILTER (WHERE has_rent) AS years_with_rent,
       coalesce(string_agg(year, ',' ORDER BY year) FILTER (WHERE has_rent IS NULL), '')
           AS missing_years
FROM planned LEFT JOIN delivered USING (geo_id, unit_id, year)
GROUP BY 1, 2
