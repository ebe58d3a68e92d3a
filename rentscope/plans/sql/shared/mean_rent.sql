CAST(sign(sum(rent)) * ((2 * abs(CAST(sum(rent) * 100 AS BIGINT)) + count(rent))
                        // (2 * count(rent))) * 0.01 AS DECIMAL(10, 2))
