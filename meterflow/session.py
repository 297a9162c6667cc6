"""Spark session settings for the command line, tests and notebooks."""

from pyspark.sql import SparkSession

_SETTINGS = {
    # The jobs rely on adaptive query execution (AQE) to size shuffle partitions, split skewed
    # partitions in joins and writes, and choose broadcast joins from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many jobs have their widest stages in common, so let them reuse the cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Explain output is unused here, and expensive for plans with one expression per period.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Use a single class loader so that code is compiled once for both planning and tasks.
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing local folders on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Parquet pages have their own checksums, so .crc sidecar files only add overhead.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.parquet.page.verify-checksum.enabled": "true",
}


def get_cluster_session() -> SparkSession:
    """Return the active session, or create one using spark-submit's master, resources and paths."""
    return SparkSession.getActiveSession() or _get_or_create_session(_SETTINGS)


def get_local_session(
    cores: int, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _get_or_create_session(
        _SETTINGS | _LOCAL_SETTINGS | parallelism | (overrides or {})
    )


def _get_or_create_session(settings: dict[str, str]) -> SparkSession:
    return SparkSession.builder.appName("meterflow").config(map=settings).getOrCreate()
