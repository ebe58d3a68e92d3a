{{panel}},
city_changes AS (
    SELECT geo_id, city_name, treated AS treatment_group,
           avg(rent) FILTER (WHERE year = 2017) AS rent_2017,
           avg(rent) FILTER (WHERE year = 2019) AS rent_2019,
           round_even((rent_2019 - rent_2017) / nullif(rent_2017, 0) * 100 * 100, 0) / 100
               AS change_pct,
           round_even(rent_2019 - rent_2017, 0) AS change_abs
    FROM two_bedroom WHERE year IN (2017, 2019) GROUP BY 1, 2, 3
)
