WITH profiled AS (SELECT * FROM monthly_rents),
measures AS (
    SELECT unnest(['population', 'latitude', 'longitude', 'obs_year', 'obs_month', 'avg_rent_cad',
                   'vacancy_rate'])
),
{{overview}}
SELECT * FROM overview
