"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentscope.runtime import temporary_defaults
from rentscope.sources.keyed_table import MergeStrategy, KeyedTable
from rentscope.sources.store import TableStore

# State is never evicted, so the default state store would exhaust the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A streaming job with its tables, quarantine and checkpoint under ``<output_dir>/<name>``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. All writes are
    idempotent, so no row is lost or double-counted.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str) -> None:
        self._store = TableStore(spark, TableStore(spark, output_dir).path(name))

    def table(
        self, name: str, schema: str, merge_strategy: MergeStrategy
    ) -> KeyedTable:
        """Open a keyed table in the job's output directory."""
        return KeyedTable(
            self._store.spark, self._store.path(name), schema, merge_strategy
        )

    def quarantine(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Write rejected rows to this batch's partition of ``quarantine``."""
        self._store.quarantine(**{f"batch_id={batch_id}": rejected_df})

    def catch_up(
        self, stream_df: DataFrame, on_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Process all available input, passing each batch of new or updated rows to ``on_batch``."""
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .option("checkpointLocation", self._store.path("progress"))
            .trigger(availableNow=True)
        )
        # The query copies the session config at start, so the settings can be restored afterwards.
        with temporary_defaults(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
