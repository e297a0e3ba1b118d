"""Session settings the jobs are written for.

The jobs rely on adaptive query execution (coalescing small shuffles,
splitting skewed join partitions, broadcasting small sides by measured
size) and on a shared checkpoint folder. ``session_settings`` gives those
settings, with the shuffle partition count derived from the input size so
that each reducer handles about ``bytes_per_partition`` bytes. The web UI
stays off unless asked for, since batch jobs need no listening port.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def session_settings(input_bytes: int | None = None, checkpoint_dir: str | None = None,
                     bytes_per_partition: int = 256 * 1024 * 1024,
                     web_ui: bool = False) -> dict[str, str]:
    settings = {
        "spark.ui.enabled": "true" if web_ui else "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(bytes_per_partition // 2),
        "spark.sql.files.maxPartitionBytes": str(bytes_per_partition),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if input_bytes:
        partitions = max(1, -(-input_bytes // bytes_per_partition))
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    return settings


def build_session(app_name: str = "roomheat", **kwargs) -> SparkSession:
    """A session with ``session_settings(**kwargs)`` applied."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in session_settings(**kwargs).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
