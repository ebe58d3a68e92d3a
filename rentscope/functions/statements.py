"""Run user-supplied SQL, often written for databases where ``numeric`` has arbitrary precision."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Without an explicit precision, Spark treats each of these as ``decimal(10, 0)``.
_DECIMAL_TYPES = ("numeric", "decimal", "dec")

_TOKEN = re.compile(
    r"""(?P<skipped>--[^\r\n]*) | /\* | r'[^']*' | r"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*"
        | `[^`]*` | \w+ | :: | \S""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


class LossyCastError(ValueError):
    """Raised when a statement contains a cast that would silently drop decimal places in Spark."""


def _tokenize(statement: str) -> Iterator[str]:
    """Yield lowercase tokens (words, symbols and whole quoted strings), skipping comments."""
    text, position = statement.lower(), 0
    while token := _TOKEN.search(text, position):
        position = token.end()
        depth = int(token[0] == "/*")
        if not depth and not token["skipped"]:
            yield token[0]
        while depth and (delimiter := _COMMENT_DELIMITER.search(text, position)):
            position = delimiter.end()
            depth = depth + (1 if delimiter[0] == "/*" else -1)


def find_bare_cast(statement: str) -> str | None:
    """Return the generic form of the first decimal cast with no explicit precision, or None."""
    tokens = ["", *_tokenize(statement), ""]
    call_stack = [""]
    for prev_token, token, next_token in zip(tokens, tokens[1:], tokens[2:]):
        if token == "(":
            call_stack.append(prev_token)
        elif token == ")" and len(call_stack) > 1:
            call_stack.pop()
        elif (
            token == "decimal"
            and next_token == "("
            and prev_token not in ("::", "as", "<", ":")
        ):
            return "decimal(...)"
        elif token in _DECIMAL_TYPES and next_token != "(":
            if prev_token == "::":
                return f"::{token}"
            if prev_token == "as" and call_stack[-1] in ("cast", "try_cast"):
                return f"{call_stack[-1]}(... as {token})"
            if (prev_token, next_token) == ("<", ">"):
                return f"array<{token}>"
            if next_token.startswith("'"):
                return f"{token} '...'"
    return None


def run_select(spark: SparkSession, statement: str) -> DataFrame:
    """Run a single SELECT, rejecting other statements and decimal casts with no precision."""
    if cast := find_bare_cast(statement):
        raise LossyCastError(
            f"{cast} has no precision, so Spark would round to whole numbers and drop the cents;"
            " cast to a sized type such as numeric(12, 2), or leave the cast out"
        )
    # Only a query parses inside parentheses, so the statement cannot drop or overwrite anything.
    return spark.sql(f"(\n{statement.strip().removesuffix(';')}\n)")
