CAST(sign(sum(vacancy)) * ((2 * abs(CAST(sum(vacancy) * 100 AS BIGINT)) + count(vacancy))
                           // (2 * count(vacancy))) * 0.01 AS DECIMAL(5, 2))
