"""Formulas written in SQL and applied to columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.numeric import as_column


def formula(sql: str, **inputs: Column | str) -> Column:
    """Evaluate ``sql`` with each named input bound to ``v.<name>``.

    Each input is evaluated once, whereas ordinary column arithmetic would inline it at every
    reference. The formula is interpreted rather than code-generated, so it is best suited to
    aggregated rows or inputs that are already expensive.
    """
    bindings = F.struct(
        *(as_column(value).alias(name) for name, value in inputs.items())
    )
    return F.call_function("transform", F.array(bindings), F.expr(f"v -> {sql}"))[0]
