"""Spark session settings the library assumes."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  Timestamps are wall-clock values without a
# zone, so the session runs in UTC; adaptive execution re-plans joins and
# shuffles from runtime sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of raw data.

    Shuffles start with about one partition per ``target_partition_bytes``
    of input (adaptive execution then merges small ones and splits skewed
    ones), scans split files at 256 MB, and a skewed join partition is one
    five times the median and above 512 MB.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
    }


def build_session(
    app_name: str = "orderline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset so the launcher decides; set
    ``shuffle_partitions`` to roughly total input size / 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
