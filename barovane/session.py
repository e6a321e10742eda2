"""Spark session builders for the CLI and local development."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds an extra shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
    "spark.ui.showConsoleProgress": "false",
    # Local files are cheap to open, so even small ones are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.files.maxPartitionBytes": "32m",
    # Listing local directories on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    # Skip the .crc sidecar files; Parquet has its own checksums.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Loading the ICU case tables takes seconds, and sensor types are ASCII.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Let streaming queries share generated code with the session that started them.
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_cluster_session() -> SparkSession:
    """A session whose master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return SparkSession.builder.appName("barovane").config(map=_SETTINGS).getOrCreate()


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session with one shuffle partition per core."""
    merged_settings = {
        **_SETTINGS,
        **_LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("barovane").master(f"local[{cores}]")
    return builder.config(map=merged_settings).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
