"""SparkSession factory with performance tuning. These settings do not affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from rentscope.runtime import apply_defaults

# Static configs, read once at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs dozens of short, often similar stages, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_MODE_SETTINGS = {
    # With the whole heap in one JVM, Spark would allocate 64 MB pages even for tiny tasks.
    "spark.buffer.pageSize": "2m",
    # Tune for batch throughput and make room for classes generated by both planning and tasks.
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
}

# Cluster and ``spark-submit`` configs take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON bodies compress 10x in a shuffle, so even a small partition can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A response body can be hundreds of kilobytes, and a scan holds a full batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("rentscope").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_MODE_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark
