"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from rentscope import cli
from rentscope.jobs import JOBS
from rentscope.sources.csv_files import read_csv


@pytest.mark.parametrize("job", JOBS)
def test_job_help_includes_docstring_summary(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert JOBS[job].__doc__.splitlines()[0] in capsys.readouterr().out


def test_option_types_match_job_parameters():
    parser = cli.build_parser()
    bootstrap_args = parser.parse_args(
        ["did_city_bootstrap", "--data-dir", "d", "--replicates", "50"]
    )
    assert (bootstrap_args.replicates, bootstrap_args.policy_year) == (50, 2018)
    stream_argv = ["stream_annual_rates", "--data-dir", "d"]
    assert parser.parse_args(stream_argv).files_per_batch is None
    assert (
        parser.parse_args([*stream_argv, "--files-per-batch", "7"]).files_per_batch == 7
    )
    report_argv = ["constraint_violation_report", "--data-dir", "d"]
    assert not parser.parse_args(report_argv).raise_on_refusal
    assert parser.parse_args([*report_argv, "--raise-on-refusal"]).raise_on_refusal


def test_prints_or_saves_job_result(spark, odd_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    preview_argv = ["annual_extract_preview", "--data-dir", odd_dir, "--rows", "3"]
    cli.main(
        ["parallel_trends", "--data-dir", odd_dir, "--order-by", "year", "--show", "3"]
    )
    assert re.findall(r"^\|(\d+)", capsys.readouterr().out, re.MULTILINE) == [
        "999",
        "999",
        "2004",
    ]
    cli.main(preview_argv)
    assert capsys.readouterr().out.count("Alder") == 3

    cli.main([*preview_argv, "--save-to", str(tmp_path / "tables")])
    parquet_df = spark.read.parquet(str(tmp_path / "tables" / preview_argv[0]))
    cli.main([*preview_argv, "--save-to", str(tmp_path / "csv"), "--format", "csv"])
    csv_df = read_csv(spark, str(tmp_path / "csv" / preview_argv[0]), parquet_df.schema)
    assert [row.position for row in parquet_df.collect()] == [1, 2, 3]
    assert csv_df.collect() == parquet_df.collect()


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(JOBS)
