"""Test helpers for building small input tables and comparing results."""

import datetime
import decimal
import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from rentscope.sources.tables import SCHEMAS


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Missing columns are null; NaN is preserved."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_input_tables(data_dir, **tables):
    """Append one Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(rows, SCHEMAS[name])
        )
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def count_rows_per_file(directory):
    """Return the row count of each Parquet part file under ``directory``."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    }


def parse_timestamp(text):
    return datetime.datetime.fromisoformat(text)


def parse_date(text):
    return datetime.date.fromisoformat(text)


def least_squares(x, y):
    """Fit ordinary least squares and return the coefficients and residuals."""
    coefficients = np.linalg.lstsq(x, y)[0]
    return coefficients, np.asarray(y - x @ coefficients)


def student_t_p_value(t, dof):
    """Return the two-sided p-value by integrating the density over ``atan(t / sqrt(dof))``."""

    def integrate_tail(angle):
        angles = np.linspace(angle, math.pi / 2, 2_000_001)
        return np.trapezoid(np.cos(angles) ** (dof - 1), angles)

    return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)


def get_physical_plan(df):
    """Return the physical plan as text (the final AQE plan if ``df`` has been collected)."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def duckdb_query(data_dir, sql):
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                # Parquet statistics exclude NaN, so DuckDB must not use them to rule out NaN values.
                source = f"read_parquet('{files}', can_have_nan = true)"
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {source}")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def _sort_key(row):
    """Sort by non-float values first so that rounding differences cannot misalign rows."""
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [f"{value:z.6g}" for value in floats], floats


def _values_match(actual, expected, relative, absolute):
    numeric_types = (int, float, decimal.Decimal)
    if isinstance(actual, float) and isinstance(expected, numeric_types):
        return math.isclose(actual, expected, rel_tol=relative, abs_tol=absolute)
    return actual == expected


def assert_rows(df, expected, relative=1e-6):
    """Assert that ``df`` contains exactly the expected rows, ignoring order.

    P-value columns use a near-zero absolute tolerance, so even tiny values must match.
    """
    p_value_suffixes = ("p_value", "q_value", "_p")
    abs_tols = [
        1e-299 if name.endswith(p_value_suffixes) else 1e-9 for name in df.columns
    ]
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:9]}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, e, relative, tol)
            for a, e, tol in zip(actual_row, expected_row, abs_tols, strict=True)
        )
        assert (
            rows_match
        ), f"{df.columns}\n     got {actual_row}\nexpected {expected_row}"
