WITH {{panel}}, {{regressions}},
residuals AS (
    SELECT model, rent - mean_rent - slope * (rate - mean_rate) AS e
    FROM rated JOIN cells USING (treated, post) JOIN fits ON ssr IS NOT NULL
),
shapes AS (
    SELECT model, CASE WHEN count(*) >= 8 THEN CAST(count(*) AS DOUBLE) END AS m,
           avg(e ** 3) / avg(e ** 2) ** 1.5 AS skew, avg(e ** 4) / avg(e ** 2) ** 2 AS kurtosis
    FROM residuals GROUP BY 1
),
constants AS (
    SELECT *,
           sqrt(6 * (m * m + 27 * m - 70) * (m + 1) * (m + 3)
                / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) - 2) - 1 AS w,
           6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
               * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS c,
           6 + 8 / c * (2 / c + sqrt(1 + 4 / c ** 2)) AS a,
           (kurtosis - 3 * (m - 1) / (m + 1))
               / sqrt(24 * m * (m - 2) * (m - 3) / ((m + 1) ** 2 * (m + 3) * (m + 5))) AS u
    FROM shapes
)
SELECT model, n, skew, kurtosis, n / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4) AS jarque_bera,
       exp(-jarque_bera / 2) AS jarque_bera_p,
       asinh(skew * sqrt((m + 1) * (m + 3) / (6 * (m - 2)) * (w - 1) / 2)) ** 2 / (ln(w) / 2)
           + (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + u * sqrt(2 / (a - 4))))) ** 2 * 9 * a / 2
           AS omnibus,
       exp(-omnibus / 2) AS omnibus_p
FROM fits LEFT JOIN constants USING (model)
