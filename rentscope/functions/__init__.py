"""Column expressions: rounding, periods, JSON values and probability distributions."""
