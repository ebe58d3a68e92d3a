"""JSON parsing with strict syntax validation and lenient type handling.

Declare every field as a variant and extract it with these functions, so the same conversion rules
apply regardless of which Spark parser handled the document.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.formula import formula
from rentscope.functions.numeric import is_finite
from rentscope.runtime import apply_defaults

_PLAIN_DECIMAL = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"
_NUMBER_TYPES = r"\A(BIGINT|DECIMAL|DOUBLE)"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'mismatch')"""

# JSON allows duplicate keys, but Spark variants accept them only with this session setting.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Random sentinel keys, so the input cannot forge them.
_OPENING = uuid.uuid4().hex
_CLOSING = uuid.uuid4().hex


def with_parsed_json(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Parse the JSON in ``text`` with ``schema`` and add the result as column ``name``.

    The result is null unless the entire text is a single valid JSON value. A type mismatch nulls
    only the affected field or element. For duplicate keys the last value is used; to support this,
    the session is configured to allow duplicate keys in variants.

    Spark's parsers ignore anything after the first value, so the text is wrapped in an envelope
    object that parses to exactly its two sentinel keys only if the text is a single value.
    ``from_json`` is the faster parser, but it discards a whole array on one mismatched element, so
    documents it flags as corrupt are reparsed as variants.
    """
    apply_defaults(df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF)
    wrapped = (
        f"""concat('{{"frame":{{"{_OPENING}":[', v.text, '],"{_CLOSING}":[]}}}}')"""
    )
    envelope_schema = f"'struct<frame: map<string, array<{schema}>>, mismatch: string>'"
    envelopes = f"""transform(
        array(from_json({wrapped}, {envelope_schema}, {_STRICT_JSON_OPTIONS})),
        quick -> IF(quick.mismatch IS NULL, quick,
                    try_variant_get(try_parse_json({wrapped}), '$', {envelope_schema})).frame)"""
    is_valid = (
        f"size(f) = 2 AND size(f['{_OPENING}']) = 1 AND size(f['{_CLOSING}']) = 0"
    )
    payload = f"transform({envelopes}, f -> IF({is_valid}, f['{_OPENING}'][0], NULL))"
    # A generator runs once per row; a projection would be inlined into every downstream filter.
    return df.withColumn(name, F.explode_outer(formula(payload, text=text)))


def json_member(members: Column, key: Column) -> Column:
    """Return the last value for ``key`` in a JSON object parsed as a map."""
    reverse_position = F.array_position(F.reverse(F.map_keys(members)), key).cast("int")
    return F.get(F.map_values(members), F.size(members) - reverse_position)


def json_text(value: Column) -> Column:
    """Convert a variant to a string. JSON strings are unquoted and JSON null becomes null."""
    return F.try_variant_get(value, "$", "string")


def json_integer(value: Column, data_type: str) -> Column:
    """Cast a variant holding a JSON integer (no fraction or exponent) to ``data_type``.

    Return null for any other value, or if the integer does not fit.
    """
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", data_type)
    )


def json_numeric_string(value: Column) -> Column:
    """Convert a variant holding a JSON number or a plain decimal string to a numeric string.

    Anything else returns null, including strings such as ``1e3`` or ``NaN`` that a cast would
    accept, and numbers that overflow a double.
    """
    text = json_text(value)
    is_numeric = text.rlike(_PLAIN_DECIMAL) | F.schema_of_variant(value).rlike(
        _NUMBER_TYPES
    )
    return F.when(is_numeric & is_finite(text.try_cast("double")), text)
