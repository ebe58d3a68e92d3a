"""Deduplicating WARC writer and corruption-tolerant reader for any file system Spark supports."""

import datetime
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentscope.llm.columns import text_digest, text_of
from rentscope.llm.warc_format import encode_record, format_sha1_digest, recover_records
from rentscope.operators.joins import lookup_join
from rentscope.runtime import materialize
from rentscope.sources import files

ARCHIVE_BYTES = 64 << 20

_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_SCAN_SCHEMA = """archive string, offset bigint, length bigint, inner_offset bigint, problem string,
    fields map<string, string>, http_header string, payload binary"""


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return one row per page: originals keep ``payload``, duplicates refer to it via ``first``."""
    payload = text_of("html").cast("binary")
    url = F.col("url").cast("string").cast("binary").alias("url")
    keyed = pages.select(
        text_digest(payload).alias("key"),
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", url).alias("page"),
        payload.alias("payload"),
    )
    metadata = [
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.octet_length("payload").alias("size"),
    ]
    responses = (
        keyed.groupBy("key")
        .agg(F.min("page").alias("page"), F.any_value("payload").alias("payload"))
        .select("key", "page.*", *metadata, "payload")
    )
    # Materialized row IDs break ties between identical rows, so exactly one is the original.
    page_with_row_id = F.col("page").withField(
        "serial", F.monotonically_increasing_id()
    )
    numbered = materialize(
        keyed.select("key", page_with_row_id.alias("page"), *metadata)
    )
    originals = numbered.groupBy("key").agg(
        F.min("page").alias("first"), F.count("*").alias("n")
    )
    revisits = (
        lookup_join(numbered, originals.where("n > 1"), ["key"])
        .where("page.serial <> first.serial")
        .select("key", "page.*", "sha1", "size", "first")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _encode_capture(capture: dict, crawl_id: uuid.UUID, date: str) -> bytes:
    def make_record_id(row_id: int | None) -> str:
        return "<{}>".format(
            uuid.uuid5(crawl_id, f"{capture['key'].hex()} {row_id}").urn
        )

    def encode_uri(url: bytes | None) -> str:
        return quote(url or b"about:blank", _URI_SAFE_CHARS)

    original = capture["first"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(capture["serial"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(capture["url"]),
        "WARC-Payload-Digest": format_sha1_digest(capture["sha1"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(None),
            "WARC-Refers-To-Target-URI": encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = _HTTP_HEADER % capture["size"] + b"\r\n\r\n" + (capture["payload"] or b"")
    return encode_record(fields, block)


def _compress_chunks(records: Iterable[bytes], chunk_bytes: int) -> Iterator[bytes]:
    """Compress each record as a gzip member and yield chunks that each end in a zero byte."""

    def finalize_chunk(chunk: bytearray) -> bytes:
        # A member ends with its size's high byte: 0 below 16 MB. Otherwise append an empty member.
        return bytes(chunk + zlib.compress(b"", wbits=31) if chunk[-1] else chunk)

    chunk = bytearray()
    for record in records:
        chunk += zlib.compress(record, level=4, wbits=31)
        if len(chunk) >= chunk_bytes:
            yield finalize_chunk(chunk)
            chunk.clear()
    if chunk:
        yield finalize_chunk(chunk)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime.datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``.warc.gz`` files in a new directory.

    Among pages with the same payload, the one with the smallest ID becomes a response record and
    the rest become revisit records. ``Page-ID`` and ``Refers-To-Page-ID`` hold the IDs. Files roll
    over at about ``archive_bytes``. Spark's committer publishes them, so a failed task leaves none.

    Null HTML becomes an empty payload and a null or empty URL becomes ``about:blank``. A null ID
    sorts last and its field is omitted. Duplicate rows share a single response. Payloads are never
    truncated. Other columns are ignored, and empty input produces a directory with no records.
    """
    timestamp = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    crawl_id = uuid.uuid4()
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    chunk_bytes = min(_CHUNK_BYTES, archive_bytes)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        records = (
            _encode_capture(row, crawl_id, date)
            for rows in slices
            for row in rows.to_pylist()
        )
        for chunk in _compress_chunks(records, chunk_bytes):
            yield pa.record_batch([[chunk[:-1]]], ["chunk"])

    # The text sink writes bytes unchanged; its line separator restores each chunk's last byte.
    chunks = (
        _deduplicate_payloads(pages)
        .mapInArrow(encode_batches, "chunk binary")
        .selectExpr("string(chunk)")
    )
    chunks.write.option("maxRecordsPerFile", archive_bytes // chunk_bytes).text(
        output_dir, compression="none", lineSep="\0"
    )
    spark = pages.sparkSession
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            filesystem, part_path = files.resolve_hadoop_path(
                spark, files.join(output_dir, name)
            )
            archive_path = files.join(
                output_dir, name.removesuffix(".txt") + ".warc.gz"
            )
            filesystem.rename(
                part_path, files.resolve_hadoop_path(spark, archive_path)[1]
            )


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per recovered record or quarantined gap in the files at ``path``.

    A file may contain uncompressed records, gzip members or both. The columns are ``archive`` plus
    the fields of ``warc_format.ScanEntry``; use ``select_records`` and ``select_quarantined_gaps``
    to separate the two row types. Validation covers each record's version line, header syntax,
    required fields, length, terminator and digests, and each member's CRC. Corruption never fails
    the job: an unparseable file yields one gap, and an empty file yields no rows. A task loads one
    file at a time, which Spark limits to 2 GB.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for entry in recover_records(content.as_py()):
                    rows.append((archive_path, *entry))
                    buffered_bytes += len(entry.payload or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_batch(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield to_batch(rows)

    archives = spark.read.format("binaryFile").load(path)
    return archives.select("path", "content").mapInArrow(scan_batches, schema)


def select_records(entries: DataFrame) -> DataFrame:
    """Return a scan's valid records. ``fields`` holds their headers, keyed by lowercase name."""
    return entries.where("problem IS NULL").drop("problem")


def select_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return a scan's quarantine log: the byte ranges skipped in each archive, with the reason."""
    gaps = entries.where("problem IS NOT NULL")
    return gaps.select("archive", "offset", "length", "inner_offset", "problem")
