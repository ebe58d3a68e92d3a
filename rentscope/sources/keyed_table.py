"""A merge-on-read Parquet table that upserts by writing only the changed rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentscope.operators.joins import lookup_join
from rentscope.operators.versions import get_latest_records
from rentscope.runtime import create_literal_df
from rentscope.sources import files
from rentscope.sources.manifest import Manifest

# Number of segments that triggers compaction.
COMPACTION_THRESHOLD = 8

# Reduces to one row per key. Must be associative, so merging in stages equals merging in one pass.
MergeStrategy = Callable[[DataFrame], DataFrame]


def keep_latest_version(
    key_cols: Sequence[str], version_cols: Sequence[str]
) -> MergeStrategy:
    """Return a strategy that keeps the highest version per key, regardless of arrival order."""
    return lambda df: get_latest_records(df, key_cols, version_cols)


def aggregate_by_key(key_cols: Sequence[str], *agg_exprs: Column) -> MergeStrategy:
    """Return a strategy that groups by ``key_cols`` and applies ``agg_exprs``."""
    return lambda df: df.groupBy(*key_cols).agg(*agg_exprs)


class _Segment(NamedTuple):
    slot: int
    size: int


class KeyedTable:
    """A table with one row per key, written as one segment per batch and merged on read.

    Size-tiered compaction periodically merges the newest segments with older ones of similar size,
    so a row is rewritten roughly once each time the table doubles. Each segment is written to an
    unused slot and then committed to the manifest. Only one writer at a time is supported, and
    readers may lag by one batch. If ``serial_col`` names an ID column, its maximum is tracked.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_strategy: MergeStrategy,
        serial_col: str | None = None,
    ) -> None:
        self._spark, self._folder = spark, path
        self._schema = StructType.fromDDL(schema)
        self._combine = merge_strategy
        self._serial = serial_col
        self._manifest = Manifest(spark, path)
        self.columns = self._schema.names

    @property
    def exists(self) -> bool:
        """Whether any batch has been committed."""
        return bool(self._segments())

    @property
    def highest_serial(self) -> int:
        """The high-water mark of ``serial_col``, or 0 if there is none."""
        return self._manifest.content.get("highest_serial", 0)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``among``."""
        segments = self._segments()
        df = self._scan(segments)
        if among is not None:
            df = lookup_join(df, among.distinct(), among.columns, "left_semi")
        return (self._combine(df) if len(segments) > 1 else df).select(self.columns)

    def merge(
        self, changes: DataFrame | list[DataFrame], batch_id: int | None = None
    ) -> DataFrame:
        """Reduce ``changes`` to one row per key, then ``append`` the result.

        ``changes`` may be a list of DataFrames with disjoint keys. Each is reduced separately,
        which avoids reshuffling one that is already partitioned by key.
        """
        change_dfs = changes if isinstance(changes, list) else [changes]
        merged_dfs = (self._combine(df.select(self.columns)) for df in change_dfs)
        return self.append(reduce(DataFrame.unionByName, merged_dfs), batch_id)

    def append(self, changes_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write ``changes_df``, which must have one row per key, and return the stored rows.

        A ``batch_id`` equal to the last committed one is treated as a replay and writes nothing.
        """
        self._manifest.refresh()
        segments = self._segments()
        if batch_id is not None and batch_id == self._manifest.content.get("batch"):
            # A stateful query must still evaluate a replayed batch to update its state store.
            changes_df.write.save(format="noop", mode="append")
        else:
            used_slots = {segment.slot for segment in segments}
            free_slots = (slot for slot in count() if slot not in used_slots)
            if to_compact := self._worth_compacting(segments):
                compacted = self._write(
                    self._combine(self._scan(to_compact)), next(free_slots)
                )
                segments[-len(to_compact) :] = [compacted]
            segments.append(self._write(changes_df, next(free_slots)))
            max_serial = self._highest_serial_with(segments[-1])
            self._manifest.publish(
                {"segments": segments, "batch": batch_id, "highest_serial": max_serial}
            )
        return self._scan(segments[-1:])

    @staticmethod
    def _worth_compacting(segments: list[_Segment]) -> list[_Segment]:
        """Select the trailing segments to compact once ``COMPACTION_THRESHOLD`` is reached.

        Start with the last two and extend backwards while the preceding segment is at most twice
        the total size of those selected.
        """
        if len(segments) < COMPACTION_THRESHOLD:
            return []
        start = len(segments) - 2
        while start and segments[start - 1].size <= 2 * sum(
            s.size for s in segments[start:]
        ):
            start -= 1
        return segments[start:]

    def _highest_serial_with(self, segment: _Segment) -> int:
        segment_max = (
            self._serial and self._scan([segment]).agg(F.max(self._serial)).first()[0]
        )
        return max(self.highest_serial, segment_max or 0)

    def _segments(self) -> list[_Segment]:
        return [
            _Segment(*entry) for entry in self._manifest.content.get("segments", [])
        ]

    def _slot_folder(self, slot: int) -> str:
        return files.join(self._folder, f"segment-{slot}")

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return create_literal_df(self._spark, [], self._schema.simpleString())
        paths = (self._slot_folder(segment.slot) for segment in segments)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, slot: int) -> _Segment:
        path = self._slot_folder(slot)
        df.select(self.columns).to(self._schema).write.parquet(path, "overwrite")
        return _Segment(slot, files.size(self._spark, path))
