SELECT row_number() OVER (
           ORDER BY city_name NULLS LAST,
                    list_position(['Bachelor', '1-Bedroom', '2-Bedroom', '3-Bedroom'], unit_type)
                        NULLS LAST,
                    unit_type, reference_period NULLS LAST, geo_id, avg_rent_cad NULLS LAST
       ) AS position, *
FROM (SELECT city_name, unit_type, reference_period, geo_id,
             if(isnan(avg_rent_cad), NULL, avg_rent_cad) AS avg_rent_cad
      FROM annual_rents)
QUALIFY position <= 10
