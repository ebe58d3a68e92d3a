-- The two-sided tail of "t" at "df": Simpson's rule over the density, in the angle whose tangent
-- is t / sqrt(df), up to where the density has fallen by a factor of exp(45).
CASE WHEN t IS NOT NULL AND df > 0 THEN list_transform(
    [{'low': atan(abs(t) / sqrt(df)),
      'high': acos(cos(atan(abs(t) / sqrt(df))) * exp(-45 / greatest(df - 1, 1)))}],
    lambda span: 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi())
        * (span.high - span.low) / 3000
        * list_sum(list_transform(range(1001), lambda i:
              CASE WHEN i IN (0, 1000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
              * abs(cos(span.low + (span.high - span.low) * i / 1000)) ** (df - 1))))[1] END
