WITH {{panel}}
SELECT city_name, province_code, treated AS treatment_group, type_name AS unit_type, year,
       post AS post_2018, rent AS avg_rent_cad, rate AS avg_policy_rate
FROM panel JOIN unit_types USING (unit_id)
