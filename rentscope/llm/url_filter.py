"""URL filter: explicit rules first, then gradient-boosted trees on lexical features.

Parsing, features, rules and the trees are all Spark expressions. Only training collects rows to the
driver, and at most ``BoostingParams.max_examples`` of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from rentscope.llm.columns import ascii_lower, text_of
from rentscope.operators.joins import broadcast_if_small, lookup_join
from rentscope.runtime import materialize

# Words in the host names of gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "popunder", "tracker"),
    *("keygen", "spam", "warez"),
)

URL_BOOSTING_PARAMS = BoostingParams(trees=20, depth=3)

# Smoothing pseudo-count of allowed URLs, which shrinks the block rate of rare suffixes toward zero.
_SUFFIX_PRIOR = 10

# The last one and two labels of a host, without its port.
_SUFFIXES = {"tld": -1, "domain": -2}

_LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "escapes": "regexp_count(url, '%[0-9A-Fa-f]{2}')",
    "query_length": "length(query)",
    "parameters": "regexp_count(query, '[^&;]+')",
    "extension_length": "length(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$', 1))",
}

FEATURES = (
    *_LEXICAL_FEATURES,
    "entropy",
    "host_entropy",
    *(f"{suffix}_{stat}" for suffix in _SUFFIXES for stat in ("urls", "blocked")),
)


class UrlRule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _parse_urls(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse the ``url`` column into components, which are all empty if it has no ``://``."""
    url = text_of("url")
    host, path, query = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    parts = {"url": url, "host": ascii_lower(host), "path": path, "query": query}
    hostname = F.regexp_replace("host", r":[0-9]*\z", "")
    suffixes = {
        suffix: F.substring_index(hostname, ".", n) for suffix, n in _SUFFIXES.items()
    }
    return df.select(*extra_cols, *(v.alias(k) for k, v in parts.items())).withColumns(
        suffixes
    )


def _entropy(col_name: str) -> Column:
    """Compute the Shannon entropy of each value's characters, in bits."""
    text = F.col(col_name)
    length = F.greatest(F.length(col_name), F.lit(1))
    frequencies = F.transform(
        F.array_distinct(F.split(text, "")),
        lambda character: 1 - F.length(F.replace(text, character)) / length,
    )
    return F.aggregate(
        frequencies, F.lit(0.0), lambda acc, p: acc - F.zeroifnull(p * F.log2(p))
    )


def _with_features(
    parsed: DataFrame, suffix_counts: DataFrame, folds: Column
) -> DataFrame:
    """Add ``FEATURES``, averaging suffix counts over ``folds``, an array of fold IDs (0 or 1)."""
    lexical = {name: F.expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
    df = parsed.withColumns(
        lexical | {"entropy": _entropy("url"), "host_entropy": _entropy("host")}
    )

    def fold_mean(counts_col: str) -> Column:
        fold_counts = F.transform(
            folds, lambda fold: F.zeroifnull(F.get(counts_col, fold))
        )
        return F.aggregate(fold_counts, F.lit(0.0), lambda acc, n: acc + n) / F.size(
            folds
        )

    for suffix in _SUFFIXES:
        lookup = suffix_counts.filter(F.col("kind") == suffix)
        lookup = broadcast_if_small(
            lookup.select(F.col("suffix").alias(suffix), "urls", "blocked")
        )
        features = {
            f"{suffix}_urls": F.log1p(fold_mean("urls")),
            f"{suffix}_blocked": fold_mean("blocked")
            / (fold_mean("urls") + _SUFFIX_PRIOR),
        }
        df = (
            lookup_join(df, lookup, [suffix], "left")
            .withColumns(features)
            .drop("urls", "blocked")
        )
    return df


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, plus labelled and blocked URL counts per host suffix in each of two folds."""

    trees: BoostedTrees
    suffix_counts: DataFrame


def label_by_host_words(
    urls: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Derive weak labels (``url, blocked``) from a keyword list, for an unlabelled crawl.

    The keywords are not features, so the model learns URL patterns instead of memorizing the list.
    """
    host_words = F.split("host", "[^a-z]+")
    blocked = F.arrays_overlap(host_words, F.lit(list(words)).cast("array<string>"))
    return _parse_urls(urls).select(
        "url", (blocked | (F.col("host") == "")).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame, params: BoostingParams = URL_BOOSTING_PARAMS
) -> UrlModel:
    """Fit boosted trees to predict boolean ``blocked`` from ``url``, ignoring unlabelled rows.

    The suffix counts cover all labelled URLs. Training uses only out-of-fold counts, to keep a
    URL's own label from leaking into its features.
    """
    labelled = labelled.select("url", F.col("blocked").alias("label")).dropna(
        subset="label"
    )
    parsed = _parse_urls(labelled, "label").withColumn(
        "fold", F.pmod(F.hash("url"), F.lit(2))
    )
    suffixes = parsed.unpivot(["label", "fold"], list(_SUFFIXES), "kind", "suffix")
    counts = suffixes.groupBy("kind", "suffix").agg(
        F.expr("array(count_if(fold = 0), count_if(fold = 1)) AS urls"),
        F.expr(
            "array(count_if(label AND fold = 0), count_if(label AND fold = 1)) AS blocked"
        ),
    )
    counts = materialize(counts)
    examples = _with_features(parsed, counts, F.array(1 - F.col("fold")))
    return UrlModel(
        fit_boosted_trees(examples, FEATURES, "label", "url", params), counts
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as ``struct<rule, verdict>``, breaking ties by order."""
    candidates = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        rule_struct = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        candidates.append(
            F.when(host_matches & F.col("path").startswith(path), rule_struct)
        )
    return F.coalesce(*candidates)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``judgement: struct<host, path, rule, verdict, block_probability>`` for column ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues up to ``?`` or ``#``. The longest matching rule sets the verdict. If no rule matches,
    it is ``block`` when the predicted probability exceeds 0.5, and ``allow`` otherwise.

    A null URL, or one without ``://``, has an empty host and path and falls back to the model. URLs
    are never truncated. Duplicate rows are each classified, and empty input gives empty output.
    All input columns are preserved, except that an existing ``judgement`` is replaced.
    """
    parsed = _parse_urls(pages.select("url", F.struct("*").alias("row")), "row")
    scored = _with_features(parsed, model.suffix_counts, F.lit([0, 1])).withColumns(
        {
            "log_odds": model.trees.log_odds_column(),
            "fitting": _longest_matching_rule(rules),
        }
    )
    classification = F.struct(
        "host",
        "path",
        "fitting.rule",
        F.expr(
            "coalesce(fitting.verdict, IF(log_odds > 0, 'block', 'allow')) AS verdict"
        ),
        F.expr("1 / (1 + exp(-log_odds)) AS block_probability"),
    )
    output_row = F.col("row").withField("judgement", classification)
    return scored.select(output_row.alias("row")).select("row.*")
