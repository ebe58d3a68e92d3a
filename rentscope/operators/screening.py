"""Row-level data validation."""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.numeric import nan_to_null

FLOATING_TYPES = ("float", "double")


class ValidationResult(NamedTuple):
    """Valid rows, and rejected rows with a comma-separated ``reasons`` column."""

    accepted: DataFrame
    rejected: DataFrame


def has_violation(rules: Mapping[str, Column]) -> Column:
    """Return whether any rule's failure condition is true, treating null as false."""
    return F.coalesce(reduce(or_, rules.values()), F.lit(False))


def violated_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return an array with the name of each rule whose failure condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )


def screen(df: DataFrame, rules: Mapping[str, Column]) -> ValidationResult:
    """Split ``df`` by named failure conditions. Every row is either accepted or rejected."""
    is_invalid = has_violation(rules)
    reasons = F.array_join(violated_rule_names(rules), ",")
    return ValidationResult(
        df.filter(~is_invalid), df.filter(is_invalid).withColumn("reasons", reasons)
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in FLOATING_TYPES]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})
