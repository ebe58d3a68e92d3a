import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from rentscope.jobs import JOBS
from rentscope.runtime import materialize
from rentscope.session import build_session
from rentscope.sources.tables import SCHEMAS
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import write_input_tables, settings

# Plan small inputs like large ones: disable automatic broadcast joins and partition coalescing.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Tests only read query plans from the event log, so exclude the events that dominate its size.
UNLOGGED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log_dir):
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables at the medium scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return EdgeCaseTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return write_input_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def tables(spark, odd_rows):
    """Return the edge-case tables in pandas, for computing expected results without Spark."""
    return {
        name: pd.DataFrame(rows, columns=StructType.fromDDL(SCHEMAS[name]).names)
        for name, rows in odd_rows.items()
    }


@pytest.fixture(scope="session")
def whole_panel(tables, odd_rows):
    """Return deduplicated, dated rents for treatment and control cities, with regression terms."""
    # Compare the raw tuples because pandas does not distinguish a null rent from NaN.
    is_duplicate = pd.Series(odd_rows["annual_rents"]).duplicated()
    rents = tables["annual_rents"][~is_duplicate].dropna(subset="reference_period")
    cities = tables["cities"].query("treatment_group in (0, 1)")
    joined = rents.drop(columns="city_name").merge(cities, on="geo_id")
    daily_rates = tables["daily_rates"][np.isfinite(tables["daily_rates"].policy_rate)]
    annual_rates = (
        daily_rates.policy_rate.groupby([date.year for date in daily_rates.rate_date])
        .mean()
        .round(2)
    )
    year = joined.reference_period.map(lambda date: date.year)
    return joined.assign(
        rent=joined.avg_rent_cad,
        year=year,
        intercept=1.0,
        treated=joined.treatment_group.astype(int),
        post=1.0 * (year >= 2018),
        treated_post=joined.treatment_group * (year >= 2018),
        rate=year.map(annual_rates),
    )


@pytest.fixture(scope="session")
def panel(whole_panel):
    return whole_panel[np.isfinite(whole_panel.rent)]


@pytest.fixture(scope="session")
def sample(panel):
    sort_cols = ["city_name", "geo_id", "unit_type", "reference_period", "rent"]
    return panel.dropna(subset="rate").sort_values(sort_cols)


@pytest.fixture(scope="session")
def users(tables):
    return tables["experiment_users"].drop_duplicates().query("arm in ('A', 'B')")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


def run_jobs(request, spark, data_dir):
    """Run each ``job`` the selected tests request from this fixture; return completed futures.

    Jobs run concurrently because a single job on a small input leaves most cores idle.
    """

    def run_job(job):
        spark.sparkContext.clearJobTags()
        spark.sparkContext.addJobTag(f"{request.fixturename}:{job}")
        return materialize(JOBS[job](spark, data_dir))

    requesting_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in requesting_tests)
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.fixture(scope="session")
def sample_runs(request, spark, sample_dir):
    return run_jobs(request, spark, sample_dir)


@pytest.fixture(scope="session")
def odd_runs(request, spark, odd_dir):
    """Run jobs on edge-case data with cluster-like settings, in a time zone that observes DST."""
    with settings(
        spark,
        {**CLUSTER_LIKE_SETTINGS, "spark.sql.session.timeZone": "America/Vancouver"},
    ):
        return run_jobs(request, spark, odd_dir)


@pytest.fixture(scope="session")
def empty_runs(request, spark, empty_dir):
    return run_jobs(request, spark, empty_dir)
