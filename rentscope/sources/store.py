"""Store job output as named Parquet tables under a root directory."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentscope.runtime import run_concurrently, create_scratch_dir
from rentscope.sources import files

# Maps each write mode to the equivalent Spark save mode.
WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class TableExistsError(RuntimeError):
    """Raised when writing to an existing table in ``fail`` mode."""


class TableStore:
    """Parquet tables in subdirectories of ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else create_scratch_dir(spark)
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path to a table's directory."""
        return files.join(self.root, name)

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "replace",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a table. If it exists, ``mode`` selects ``replace``, ``append`` or ``fail``."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
            )
        if mode == "append":
            self._require_same_columns(name, df)
        try:
            df.write.parquet(self.path(name), WRITE_MODES[mode], list(partition_by))
        except AnalysisException as error:
            if error.getCondition() == "PATH_ALREADY_EXISTS":
                raise TableExistsError(
                    f"table {name} already exists in {self.root}"
                ) from error
            raise
        self._schemas[name] = df.schema

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def quarantine(self, **rejected_dfs: DataFrame) -> None:
        """Overwrite tables of rejected rows under ``quarantine/``.

        Each task rejects only a few rows, so the output is rebalanced to avoid small files.
        """
        self.replace_all(
            {
                f"quarantine/{name}": df.hint("rebalance")
                for name, df in rejected_dfs.items()
            }
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.path(name))

    def _require_same_columns(self, name: str, df: DataFrame) -> None:
        """Check that the column names and types of ``df`` match the existing table.

        Parquet does not enforce a schema on append, so a mismatch would only surface on read.
        """
        if files.exists(self.spark, self.path(name)):
            existing_dtypes = self.read(name).dtypes
            if dict(existing_dtypes) != dict(df.dtypes):
                raise ValueError(
                    f"cannot append {df.dtypes} to {name}, which has {existing_dtypes}"
                )
