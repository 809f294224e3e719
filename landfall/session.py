"""A Spark session tuned for ingestion. The tuning affects performance only, not results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a local file system, Hadoop spawns a process for every checksum file and for every rename through
# the FileContext API. These settings avoid both.
LOCAL_STARTUP_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Listing local directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

# Settings from the cluster or the caller take precedence over these defaults.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
CLUSTER_DEFAULTS = {
    # AQE coalesces small shuffle partitions, but cannot split large ones in an aggregation.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    # One open writer per source lets a large task write partitioned output without sorting and spilling.
    "spark.sql.maxConcurrentOutputFileWriters": "40",
}


def build_session(
    app_name: str = "landfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_STARTUP_SETTINGS if master.startswith("local") else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()

    sc = spark.sparkContext
    for key, value in (
        DEFAULTS if sc.master.startswith("local") else DEFAULTS | CLUSTER_DEFAULTS
    ).items():
        if key not in (settings or {}) and not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
