"""Writers for stored tables and text outputs.

All writers overwrite only the partitions present in the data they are
given (dynamic partition overwrite), so rerunning a job over the same input
replaces what it wrote before instead of appending a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def cluster_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` on ``columns`` into the session's shuffle partition count.

    Every value of ``columns`` then lands in one task and becomes one file.
    The count is given explicitly so that adaptive execution does not merge
    the partitions into a single writer task when the data is small.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *columns)


def spread_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bring rows with equal ``columns`` together, but split those too many for one task."""
    return df.hint("rebalance", *columns)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                     fmt: str = "parquet") -> None:
    """Store ``df`` under ``path``, replacing only the partitions it holds."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .format(fmt)
       .save(path))


def write_text_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                          value: str = "value") -> None:
    """Write the ``value`` lines as one text file per partition.

    Rows are first hash-partitioned on the partition columns, so every
    output folder receives exactly one file.
    """
    cols = list(partition_by)
    rows = df.select(*cols, value)
    (cluster_by(rows, cols).sortWithinPartitions(*cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols)
       .text(path))
