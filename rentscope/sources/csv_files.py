"""Read and write RFC 4180 CSV for compatibility with spreadsheets and dashboards."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentscope.operators.screening import replace_nan_with_null

# By default, Spark trims spaces, escapes with a backslash and truncates timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV, overwriting the directory at ``path``, and return the row count.

    Nulls, NaNs and empty strings are all written as empty fields.
    """
    observation = Observation()
    observed_df = replace_nan_with_null(df).observe(
        observation, F.count("*").alias("row_count")
    )
    observed_df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, mode="overwrite")
    return observation.get["row_count"]


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or field does not match ``schema``."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
