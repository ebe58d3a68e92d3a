WITH {{city_changes}}
SELECT * FROM city_changes
