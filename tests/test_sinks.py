"""Test the CSV and table store sinks."""

import csv
import math

import pytest

from rentscope.sources.csv_files import read_csv, write_csv
from rentscope.sources.store import TableExistsError, TableStore
from tests.support import assert_rows, parse_timestamp, make_df

# Synthetic strings that CSV dialects tend to alter.
EDGE_CASE_TEXTS = [
    " padded ",
    'a "quote", a comma',
    '"',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "# not a comment",
    "null",
    "é and é and \U0001d11e",
    "\t",
]


def test_csv_round_trip_is_exact_and_readable_by_other_tools(spark, tmp_path):
    timestamp = parse_timestamp("2024-03-10 02:30:00.000001")
    rows = [(text, 0.1 + 0.2, timestamp) for text in EDGE_CASE_TEXTS]
    schema = "text string, x double, seen timestamp_ntz"
    output_dir = tmp_path / "new" / "export"
    write_csv(
        make_df(spark, [("earlier export", 0.0, timestamp)], schema), str(output_dir)
    )
    empty_text_rows = [("", math.nan, None), (None, -math.inf, None)]
    assert (
        write_csv(make_df(spark, rows + empty_text_rows, schema), str(output_dir))
        == len(rows) + 2
    )

    expected = [*rows, (None, None, None), (None, -math.inf, None)]
    assert_rows(read_csv(spark, str(output_dir), schema), expected, relative=0)
    texts = []
    for part_path in output_dir.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            texts += [record["text"] for record in csv.DictReader(csv_file)]
    assert sorted(texts) == sorted([*EDGE_CASE_TEXTS, "", ""])


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    write_csv(make_df(spark, [(1, 2)], "a int, b int"), str(tmp_path))
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "b int, a int").collect()


def test_store_overwrites_by_default_and_validates_other_write_modes(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write("numbers", spark.range(5), "fail")
    store.write("numbers", spark.range(1))
    store.write("numbers", spark.range(2), "append")
    with pytest.raises(TableExistsError):
        store.write("numbers", spark.range(9), "fail")
    with pytest.raises(ValueError, match="cannot append"):
        store.write("numbers", spark.range(9).toDF("other"), "append")
    with pytest.raises(ValueError, match="mode must be"):
        store.write("numbers", spark.range(9), "merge")
    assert_rows(store.read("numbers"), [(0,), (0,), (1,)])
