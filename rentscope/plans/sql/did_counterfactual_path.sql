WITH {{panel}},
yearly AS (
    SELECT year, avg(rent) FILTER (WHERE treated = 1) AS treated_mean,
           avg(rent) FILTER (WHERE treated = 0) AS control_mean
    FROM two_bedroom GROUP BY 1 HAVING count(DISTINCT treated) = 2
)
SELECT *, treated_mean - counterfactual AS effect
FROM (SELECT *, CASE WHEN year >= 2018 THEN control_mean + (
                    SELECT avg(treated_mean - control_mean) FROM yearly WHERE year < 2018
                ) END AS counterfactual
      FROM yearly)
