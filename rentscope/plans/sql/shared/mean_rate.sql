round_even(CAST(sum(CAST(numeral AS DECIMAL(28, 12))) * 100 AS DOUBLE) / count(*), 0) / 100
