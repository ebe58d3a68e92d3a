WITH {{panel}}, {{regressions}},
statistics AS (
    SELECT *, 1 - ssr / sst AS r_squared, (k - 1) / 2 AS a, df / 2 AS b,
           -n / 2 * (ln(2 * pi() * ssr / n) + 1) AS log_likelihood,
           acos(sqrt(least(ssr / sst, 1))) AS low, acos(cos(low) * exp(-60 / df)) AS high
    FROM fits
)
SELECT model, n, df AS df_resid, r_squared, 1 - (1 - r_squared) * (n - 1) / df AS adj_r_squared,
       (sst - ssr) / (k - 1) / (ssr / df) AS f_value,
       -- R squared is beta distributed; Simpson's rule in the angle whose squared sine it is.
       2 * exp(lgamma(a + b) - lgamma(a) - lgamma(b)) * (high - low) / 6000
           * list_sum(list_transform(range(2001), lambda i:
                 CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                 * sin(low + (high - low) * i / 2000) ** (k - 2)
                 * abs(cos(low + (high - low) * i / 2000)) ** (df - 1))) AS f_p_value,
       log_likelihood, 2 * k - 2 * log_likelihood AS aic,
       k * ln(nullif(n, 0)) - 2 * log_likelihood AS bic
FROM statistics
