"""Incrementally maintained token totals by source, language and tokenizer version.

Counts are additive, so each batch of changes reduces to one signed delta per group, which is added
to the stored totals. The cost of a batch depends on its own documents, not on the corpus size.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tokenization import TokenizerFile
from rentscope.runtime import create_literal_df
from rentscope.sources import files
from rentscope.sources.manifest import Manifest

GROUP_KEYS = ("source", "lang", "tokenizer_version")

_TOTALS_SCHEMA = """
    source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"""


def token_count(spark: SparkSession, text: Column, tokenizer: TokenizerFile) -> Column:
    """Count the tokens in the full text, excluding special tokens. Null text counts as 0."""
    get_encoder = tokenizer.on_workers(spark)

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.diff(offsets) for _, offsets in get_encoder().encode(texts)]
            )
        )

    return count_tokens(text.cast("string"))


def _compute_deltas(
    documents: DataFrame, tokenizer: TokenizerFile, sign: int
) -> DataFrame:
    return documents.select(
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer_version"),
        F.lit(sign).alias("n_documents"),
        (sign * token_count(documents.sparkSession, F.col("text"), tokenizer)).alias(
            "n_tokens"
        ),
    )


def deltas_for_inserts(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return positive deltas for inserted ``source, lang, text`` rows, without deduplicating."""
    return _compute_deltas(documents, tokenizer, 1)


def deltas_for_deletes(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return negative deltas for deleted rows, which must match the rows originally inserted."""
    return _compute_deltas(documents, tokenizer, -1)


def deltas_for_updates(
    before: DataFrame, after: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Return deltas for rows whose text, source or language has changed."""
    return deltas_for_deletes(before, tokenizer).union(
        deltas_for_inserts(after, tokenizer)
    )


class TokenTotalsStore:
    """Store token totals and their committed batch ids under ``base_dir``.

    A commit stages the new totals at an unpublished path, then atomically publishes them with the
    batch id. Each batch is therefore applied exactly once, even if retried, replayed or interrupted.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._manifest = Manifest(spark, base_dir)

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        self._manifest.refresh()
        return self._manifest.content.get("batches", [])

    def read(self) -> DataFrame:
        """Read ``source, lang, tokenizer_version, n_documents, n_tokens`` as of the last commit."""
        self._manifest.refresh()
        return self._published()

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Merge signed ``n_documents`` and ``n_tokens`` deltas into the stored totals.

        Returns False if the batch was already committed. The signature is compatible with
        ``foreachBatch``.

        A null source, language or version forms its own group, null counts are treated as 0, and
        other columns are ignored. An empty batch leaves the totals unchanged. Groups whose totals
        are both 0 are dropped. Batches may arrive out of order: a delete that precedes its insert
        leaves negative totals until the insert arrives.
        """
        committed_ids = self.batches()
        if str(batch_id) in committed_ids:
            return False
        totals = self._published()
        aligned_deltas = deltas.select(
            *(F.col(field.name).cast(field.dataType) for field in totals.schema)
        )
        agg_exprs = [
            F.sum(F.zeroifnull(name)).alias(name)
            for name in ("n_documents", "n_tokens")
        ]
        updated_totals = (
            totals.union(aligned_deltas).groupBy(*GROUP_KEYS).agg(*agg_exprs)
        )
        table_name = f"totals-{uuid.uuid4().hex}"
        nonzero_totals = updated_totals.filter("n_documents <> 0 OR n_tokens <> 0")
        nonzero_totals.write.parquet(files.join(self._folder, table_name))
        self._manifest.publish(
            {"table": table_name, "batches": [*committed_ids, str(batch_id)]}
        )
        return True

    def _published(self) -> DataFrame:
        if not self._manifest.content:
            return create_literal_df(self._spark, [], _TOTALS_SCHEMA)
        table_path = files.join(self._folder, self._manifest.content["table"])
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(table_path)
