-- The upper tail of "chi_square" at one degree of freedom: Simpson's rule over the normal density.
CASE WHEN chi_square IS NOT NULL THEN
    sqrt(2 / pi()) * (sqrt(chi_square + 90) - sqrt(chi_square)) / 3000
    * list_sum(list_transform(range(1001), lambda i:
          CASE WHEN i IN (0, 1000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
          * exp(-pow(sqrt(chi_square) * (1 - i / 1000) + sqrt(chi_square + 90) * i / 1000, 2) / 2)))
END
