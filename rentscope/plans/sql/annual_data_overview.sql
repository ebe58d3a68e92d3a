WITH profiled AS (SELECT * FROM annual_rents), measures AS (SELECT 'avg_rent_cad'), {{overview}}
SELECT * FROM overview
