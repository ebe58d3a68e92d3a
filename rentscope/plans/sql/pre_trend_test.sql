WITH {{panel}},
lines AS (
    SELECT treated, count(*) AS size, regr_syy(rent, year) AS syy,
           nullif(regr_sxx(rent, year), 0) AS sxx, regr_sxy(rent, year) / sxx AS slope,
           syy - slope ** 2 * sxx AS ssr
    FROM two_bedroom WHERE year < 2018 GROUP BY 1
),
gap AS (
    SELECT CAST(coalesce(sum(size), 0) AS BIGINT) AS n, n - 4 AS df,
           count(slope) = 2 AND df > 0 AND sum(ssr) > 1e-11 * sum(syy) AS identified,
           CASE WHEN identified THEN max(slope) FILTER (WHERE treated = 0) END AS control_slope,
           CASE WHEN identified THEN max(slope) FILTER (WHERE treated = 1) END AS treated_slope,
           treated_slope - control_slope AS slope_gap,
           CASE WHEN identified THEN sqrt(sum(ssr) / df * sum(1 / sxx)) END AS std_error,
           slope_gap / std_error AS t
    FROM lines
)
SELECT n, control_slope, treated_slope, slope_gap, std_error, {{student_tails}} AS p_value FROM gap
