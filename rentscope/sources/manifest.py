"""A versioned JSON manifest that tracks a table's current data directories."""

import json

from pyspark.sql import SparkSession

from rentscope.sources import files


class Manifest:
    """The latest manifest version in ``<table_dir>/_manifest``. Without one, ``content`` is empty.

    Writers stage data in unreferenced directories and then commit the next version, so an
    interrupted write leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._spark = spark
        self._folder = files.join(table_dir, "_manifest")
        self._read_newest()

    def refresh(self) -> None:
        """Reload if another writer has committed. Call this before choosing output directories."""
        if files.exists(self._spark, self._file(self.version + 1)):
            self._read_newest()

    def publish(self, content: dict) -> None:
        """Commit ``content`` as the next version, failing if another writer committed it first."""
        files.write_text_atomically(
            self._spark, self._file(self.version + 1), json.dumps(content)
        )
        self.version, self.content = self.version + 1, content

    def _read_newest(self) -> None:
        names = files.list_names(self._spark, self._folder)
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version, self.content = max(versions, default=0), {}
        if versions:
            self.content = json.loads(
                files.read_text(self._spark, self._file(self.version))
            )

    def _file(self, version: int) -> str:
        return files.join(self._folder, f"{version:012d}.json")
