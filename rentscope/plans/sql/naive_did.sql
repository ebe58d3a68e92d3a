WITH {{city_changes}}
SELECT count(change_pct) FILTER (WHERE treatment_group = 1) AS treated_cities,
       count(change_pct) FILTER (WHERE treatment_group = 0) AS control_cities,
       avg(change_pct) FILTER (WHERE treatment_group = 1) AS treated_change,
       avg(change_pct) FILTER (WHERE treatment_group = 0) AS control_change,
       treated_change - control_change AS did_points
FROM city_changes
