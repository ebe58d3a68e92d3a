"""Parse the cube feed. Each response describes one statistical dataset and its dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.json_values import json_integer, json_text
from rentscope.sources.responses import STATUS_ENVELOPE, Feed, status_envelope_failure

# Placeholder for labels missing from the cube metadata.
NOT_AVAILABLE = "N/A"

CUBE_FEED = Feed(
    request_key=("product_id",),
    envelope_schema=STATUS_ENVELOPE,
    body_schema="""array<struct<
        status: string,
        object: struct<
            cubeTitleEn: variant, cubeTitleFr: variant,
            cubeStartDate: variant, cubeEndDate: variant, frequencyCode: variant,
            dimension: array<struct<
                dimensionNameEn: variant,
                member: array<struct<memberId: variant, memberNameEn: variant>>>>>>>""",
    failure=status_envelope_failure,
)


def _text_or_default(col_name: str) -> Column:
    return F.coalesce(json_text(F.col(col_name)), F.lit(NOT_AVAILABLE))


def _array_size_or_zero(col_name: str) -> Column:
    return F.coalesce(F.array_size(col_name), F.lit(0))


def _explode_dimensions(parsed_df: DataFrame) -> DataFrame:
    cubes_df = parsed_df.select(
        "product_id", F.get("document", 0)["object"].alias("cube")
    )
    return cubes_df.select(
        "*", F.posexplode_outer("cube.dimension").alias("index", "entry")
    )


def extract_dimensions(parsed_df: DataFrame) -> DataFrame:
    """Return one row per cube dimension, or one row at position 0 if a cube has no dimensions."""
    return _explode_dimensions(parsed_df).select(
        "product_id",
        F.expr("coalesce(index + 1, 0) AS dimension_position"),
        _text_or_default("cube.cubeTitleEn").alias("title_en"),
        _text_or_default("cube.cubeTitleFr").alias("title_fr"),
        _text_or_default("cube.cubeStartDate").alias("start_date"),
        _text_or_default("cube.cubeEndDate").alias("end_date"),
        _text_or_default("cube.frequencyCode").alias("frequency"),
        _array_size_or_zero("cube.dimension").alias("dimension_count"),
        _text_or_default("entry.dimensionNameEn").alias("dimension_name"),
        _array_size_or_zero("entry.member").alias("member_count"),
    )


def extract_members(parsed_df: DataFrame) -> DataFrame:
    """Return one row per cube, dimension and member, with 1-based positions in source order."""
    members_df = _explode_dimensions(parsed_df).select(
        "product_id",
        F.expr("index + 1 AS dimension_position"),
        _text_or_default("entry.dimensionNameEn").alias("dimension_name"),
        F.posexplode("entry.member").alias("member_index", "member"),
    )
    return members_df.select(
        "product_id",
        "dimension_position",
        F.expr("member_index + 1 AS member_position"),
        "dimension_name",
        json_integer(F.col("member.memberId"), "bigint").alias("member_id"),
        json_text(F.col("member.memberNameEn")).alias("member_name"),
    )
