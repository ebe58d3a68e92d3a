-- What warehouse_refresh and warehouse_database_publish return, apart from rent_id.
WITH {{mart}}
SELECT * FROM mart
