"""Build training sequences from raw documents: select, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet and read back,
so executor loss never triggers recomputation of an earlier stage.

All stages process texts of any length without truncation and return empty output for empty input.
The first three preserve all columns of retained rows, regardless of column names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.decontamination import drop_contaminated
from rentscope.llm.jaccard_join import drop_near_duplicates
from rentscope.llm.packing import pack_documents
from rentscope.llm.quality import resample_by_quality
from rentscope.llm.queries import with_checksums
from rentscope.llm.tables import read_corpus
from rentscope.llm.tokenization import TokenizerFile
from rentscope.runtime import create_scratch_dir
from rentscope.session import build_session
from rentscope.sources import files


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use importance resampling to select documents similar to those labelled high quality.

    Null and blank texts are dropped. Duplicate rows tie, so they are kept or dropped together.
    """
    return resample_by_quality(docs, read_corpus(spark, sf_dir, "labels")).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and identical rows are reduced to one. Null and blank texts never match
    other documents.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and blank texts are retained, and rows are not deduplicated.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into sequences, returning one row per segment with its token ids.

    Every input row is packed. A null or blank text produces only the end-of-document token.
    """
    return with_checksums(pack_documents(docs, TokenizerFile.load()))


STAGES = [
    ("quality", select_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage writes a table named after it to ``output_dir``. Stages with complete output are
    skipped, so new input requires a new directory. Nothing is overwritten: to resume an interrupted
    run, delete its incomplete table. Without ``output_dir``, tables are written to a scratch
    directory that is removed when the application exits.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = files.join(base_dir, name)
        if not files.exists(spark, files.join(table_path, "_SUCCESS")):
            stage(spark, docs, sf_dir).write.parquet(table_path)
        docs = spark.read.parquet(table_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output_dir", help="folder for the table of each stage")
    folders = parser.parse_args()
    run(build_session(), folders.data_dir, folders.output_dir)
