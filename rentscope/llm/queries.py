"""Queries that run each operator on its full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.decontamination import find_contamination
from rentscope.llm.hamming_search import find_nearest_codes, sign_code
from rentscope.llm.html_extraction import extract_main_text, fit_extractor
from rentscope.llm.jaccard_join import jaccard_groups
from rentscope.llm.license_rules import BASE_RULES
from rentscope.llm.licenses import distinct_labels, scan_licenses
from rentscope.llm.packing import pack_documents
from rentscope.llm.page_layouts import generate_layout_pages
from rentscope.llm.quality import resample_by_quality
from rentscope.llm.tables import read_corpus
from rentscope.llm.tokenization import TokenizerFile
from rentscope.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from rentscope.llm.warc import select_records, scan_archives, write_archives
from rentscope.runtime import create_scratch_dir
from rentscope.sources import files

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and locate matches of the three base license phrases.

    ``labels`` always includes the base rule labels. ``resolved_labels`` contains only the labels
    that remain after overlapping detections are resolved.
    """
    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    base_matches = F.filter(
        "license.detections", lambda match: match.rule < len(BASE_RULES)
    )
    base_labels = distinct_labels(F.col("base"))
    labels = F.array_sort(F.array_union(base_labels, "license.labels"))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "license.n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        "license.score",
        F.array_join("license.labels", ",").alias("resolved_labels"),
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    documents, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(documents, labels).decisions()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents, items = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    scanned = find_contamination(documents.select("doc_id", "text"), items)
    sorted_item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return scanned.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that readers can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the position of each piece."""
    documents = read_corpus(spark, data_dir, "documents")
    return with_checksums(
        pack_documents(documents, TokenizerFile.load(tokenizer_path))
    ).drop("ids")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    groups = jaccard_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a tree model trained on synthetic page layouts."""
    model = fit_extractor(generate_layout_pages(spark))
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"), model)
    return extracted.selectExpr(
        "page_id", "url", "main_text AS text", "bigint(length(main_text)) AS n_chars"
    )


def hamming_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest embeddings by sign-bit Hamming distance for each id divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.filter("id % 20 = 0"), k)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read back each record's metadata with the fault-tolerant reader."""
    archive_dir = files.join(output_dir or create_scratch_dir(spark), "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    content_length = "bigint(regexp_extract(http_header, 'Content-Length: ([0-9]+)'))"
    return select_records(scan_archives(spark, archive_dir)).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        f"IF(fields['warc-type'] = 'revisit', {content_length}, length(payload)) AS payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by ``URL_RULES``, falling back to a tree model fitted on the crawl."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_by_host_words(pages))
    return classify_urls(pages, model, URL_RULES).select("page_id", "judgement.*")
