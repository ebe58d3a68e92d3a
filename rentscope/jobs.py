"""Job registry, keyed by name. Each function in a job module's ``__all__`` is registered."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rentscope.plans import (
    enrolment,
    experiments,
    exports,
    feeds,
    loads,
    policy,
    projections,
    quality,
    reports,
    robustness,
    staging,
    warehouse_reports,
)
from rentscope.streaming import experiments as experiment_streams
from rentscope.streaming import feeds as feed_streams
from rentscope.streaming import reports as report_streams

JOB_MODULES = (
    feeds,
    quality,
    staging,
    loads,
    reports,
    warehouse_reports,
    exports,
    policy,
    robustness,
    projections,
    enrolment,
    experiments,
    feed_streams,
    report_streams,
    experiment_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
