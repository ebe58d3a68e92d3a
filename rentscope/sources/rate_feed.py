"""Parse the rate feed. Each response holds the full daily history of one interest rate series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.json_values import json_member, json_numeric_string
from rentscope.functions.numeric import mean_half_even
from rentscope.functions.periods import parse_iso_date, within_years
from rentscope.operators.screening import ValidationResult, screen
from rentscope.sources.responses import Feed

RATE_PLACES = 2

# Fast path: nearly every entry looks like {"v":"1.75"}. Only the rest fall back to JSON parsing.
_STANDARD_ENTRY_PATTERN = r'\A\{"v": ?"(-?\d{1,18}(?:\.\d+)?)"\}\z'

RATE_FEED = Feed(
    request_key=("series_id",),
    envelope_schema="struct<observations: array<struct<>>>",
    # Observation values are keyed by series ID, so the field names are not known in advance.
    body_schema="struct<observations: array<map<string, string>>>",
    failure=lambda document: F.when(
        document["observations"].isNull(), "no_observations"
    ),
)


def extract_observations(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per observation.

    ``rate_date`` and ``quoted_rate`` are null when ``date_text`` and ``entry_text``, respectively,
    cannot be parsed. The rate remains a string so that means can use decimal arithmetic.
    """
    date, entry = (
        json_member(F.col("item"), key) for key in (F.lit("d"), F.col("series_id"))
    )
    rate = F.coalesce(
        F.nullif(F.regexp_extract(entry, _STANDARD_ENTRY_PATTERN, 1), F.lit("")),
        json_numeric_string(
            F.try_variant_get(F.try_parse_json(entry), "$.v", "variant")
        ),
    )
    fields = F.struct(
        F.expr("index + 1 AS item_position"),
        date.alias("date_text"),
        entry.alias("entry_text"),
        parse_iso_date(date).alias("rate_date"),
        rate.alias("quoted_rate"),
    )
    # Parse inside a generator so that predicate pushdown does not duplicate the parsing.
    return (
        parsed_df.select(
            "*", F.posexplode("document.observations").alias("index", "item")
        )
        .select("*", F.inline(F.array(fields)))
        .drop("document", "index", "item")
    )


def validate_observations(
    parsed_df: DataFrame, year_range: tuple[int, int]
) -> ValidationResult:
    """Accept valid observations within ``year_range`` and reject malformed ones from any year."""
    rejection_rules = {
        "bad_date": F.isnull("rate_date"),
        "missing_key": F.isnull("entry_text"),
        "bad_number": F.isnotnull("entry_text") & F.isnull("quoted_rate"),
    }
    valid_df, rejected_df = screen(extract_observations(parsed_df), rejection_rules)
    return ValidationResult(
        valid_df.filter(within_years("rate_date", *year_range)),
        rejected_df.drop("rate_date", "quoted_rate"),
    )


def mean_rate(rate_col: Column | str) -> Column:
    """Aggregate daily rates into an unweighted mean, rounded to the quoted precision."""
    return mean_half_even(rate_col, RATE_PLACES)
