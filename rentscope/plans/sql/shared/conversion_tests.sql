-- Per experiment: the lift in conversion and the chi-square test, cell by cell.
contingency AS (
    SELECT experiment_id, {{conversion_figures}},
           count(*) FILTER (WHERE arm = 'A' AND converted = 1) AS a_yes, users_a - a_yes AS a_no,
           count(*) FILTER (WHERE arm = 'B' AND converted = 1) AS b_yes, users_b - b_yes AS b_no,
           list_transform([users_a * (a_yes + b_yes), users_a * (a_no + b_no),
                           users_b * (a_yes + b_yes), users_b * (a_no + b_no)],
                          lambda product: CAST(product AS DOUBLE)) AS products
    FROM outcomes GROUP BY 1
),
conversion_tests AS (
    SELECT *, {{chi_square_tail}} AS p_value
    FROM (SELECT *, list_min(expected) AS min_expected,
                 CASE WHEN min_expected > 0 THEN list_sum(list_transform(
                     [a_yes, a_no, b_yes, b_no],
                     lambda seen, i: greatest(abs(seen - expected[i]) - 0.5, 0) ** 2 / expected[i]))
                 END AS chi_square
          FROM (SELECT *, list_transform(products, lambda product: product / (users_a + users_b))
                              AS expected
                FROM contingency))
)
