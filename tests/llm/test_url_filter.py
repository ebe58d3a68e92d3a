"""Tests for URL parsing and rules against a Python reference, and held-out tree model accuracy."""

import math
import re
import string

import pytest
from pyspark.sql import functions as F

from rentscope.llm import url_filter
from rentscope.llm.queries import URL_RULES, url_verdicts
from rentscope.llm.url_filter import fit_url_model, classify_urls
from tests.llm.corpus import TextGenerator, write_corpus_tables
from tests.support import assert_rows, make_df, get_physical_plan

# All URLs are synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http:///es/",
        "x://org/",
        "https://example.org",
    ),
    *(
        "HTTPS://WWW.EXAMPLE.ORG/es/1?a=b#c",
        "http://example.org/ES/",
        "http://É.example.org/en/17",
    ),
    *(
        "http://notexample.org/es/",
        "http://example.org?/es/",
        "http://example.org#/es/",
    ),
    *(
        "http://a.com/fr/x://b.org/",
        "http://a.com:80/de/",
        "http://telecom/de/",
        "http://a.com/de",
    ),
    *("http://a.com/de/\nb", "http://a.org\n/", "?u=http://a.com/de/"),
    "http://a.net/" + "é9" * 50_000,
]


def reference_match_url(url):
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    host, path = host.encode().lower().decode(), re.split("[?#]", rest[len(host) :])[0]
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, tmp_path):
    generator = TextGenerator(1)
    benign_urls = [f"https://{generator.word()}.example.net/en/{i}" for i in range(200)]
    spam_hosts = ["best-casino", "best-pills"] * 20
    spam_urls = [
        f"https://{host}.example.net/en/{i}" for i, host in enumerate(spam_hosts)
    ]
    pages = [
        *enumerate(EDGE_CASE_URLS + benign_urls + spam_urls),
        (7, EDGE_CASE_URLS[7]),
        (None, EDGE_CASE_URLS[7]),
    ]
    result = url_verdicts(spark, write_corpus_tables(tmp_path, pages=pages))
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    expected = [(page_id, *reference_match_url(url)) for page_id, url in pages]
    assert_rows(
        result.select("page_id", "host", "path", "rule", rule_verdict), expected
    )

    verdicts = dict(result.select("page_id", "verdict").collect())
    assert set(verdicts.values()) == {"allow", "block"}
    assert {verdicts[page_id] for page_id, url in pages if url in benign_urls} == {
        "allow"
    }
    assert {verdicts[page_id] for page_id, url in pages if url in spam_urls} == {
        "block"
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def make_labelled_urls(seed, count):
    """Yield synthetic (url, blocked) pairs.

    Blocked URLs have a random-character host, many query parameters, a deep path or the
    ``zzz`` suffix.
    """
    generator = TextGenerator(seed)
    for _ in range(count):
        host = generator.word() + generator.word()
        suffix = generator.choice(["aaa", "bbb", "ccc"])
        depth, n_params, anomaly = (
            generator.randint(0, 3),
            generator.randint(0, 2),
            generator.randrange(8),
        )
        if anomaly == 0:
            host = "".join(
                generator.choices(string.ascii_lowercase + string.digits, k=16)
            )
        depth += 6 * (anomaly == 1)
        n_params += 5 * (anomaly == 2)
        path = "/".join(generator.word() for _ in range(depth))
        query = "&".join(f"{generator.word()}=1" for _ in range(n_params))
        yield f"https://{host}.{'zzz' if anomaly == 3 else suffix}/{path}?{query}", anomaly < 4


@pytest.mark.usefixtures("like_a_cluster")
def test_classifies_held_out_urls_and_preserves_input_columns(spark):
    schema = "url string, blocked boolean"
    model = fit_url_model(
        make_df(spark, [*make_labelled_urls(1, 3000), ("http://a.b/", None)], schema)
    )
    conflicting_cols = dict.fromkeys(
        ["host", "length", "row", "urls", "judgement"], F.lit("kept")
    )
    held_out_df = make_df(spark, list(make_labelled_urls(2, 1000)), schema).withColumns(
        conflicting_cols
    )
    classified_df = classify_urls(held_out_df, model)
    assert classified_df.columns == held_out_df.columns
    assert (
        classified_df.where(
            "host = 'kept' AND (judgement.verdict = 'block') = blocked"
        ).count()
        >= 970
    )


def test_entropy_is_in_bits_per_character(spark):
    df = make_df(spark, [("",), ("aaaa",), ("a.𝄞.",), ("abc",)], "text string")
    assert_rows(
        df.select(url_filter._entropy("text")),
        [(0.0,), (0.0,), (1.5,), (math.log2(3),)],
    )


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert_rows(url_verdicts(spark, write_corpus_tables(tmp_path, pages=[])), [])
