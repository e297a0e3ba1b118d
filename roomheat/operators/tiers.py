"""Heat tiers for snapshots: fixed boundaries, or six groups learned from log heat.

Both forms number the groups from coldest to hottest and map that order onto
the tier ids 0, 4, 3, 1, 5, 2.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomheat.functions.tiers import COLDEST_TO_HOTTEST, tier_of_rank
from roomheat.sources.workspace import checkpointed

DEFAULT_SPLITS = (1, 5000, 50000, 300000, 2000000)


def bucket_of(value: Column, splits: Sequence[float]) -> Column:
    """Number of boundaries less than or equal to ``value``."""
    return sum((F.when(value >= s, 1).otherwise(0) for s in sorted(splits)), F.lit(0))


def assign_heat_tiers(snapshots: DataFrame, splits: Sequence[float] = DEFAULT_SPLITS) -> DataFrame:
    """Adds ``label``: the tier of each snapshot's heat under fixed boundaries."""
    return snapshots.withColumn("label", tier_of_rank(bucket_of(F.col("room_hot"), splits))
                                .cast("int"))


def optimal_groups(weight: np.ndarray, total: np.ndarray, squares: np.ndarray,
                   k: int) -> list[int]:
    """Exact least-squares split of ordered weighted points into ``k`` runs.

    Points are given by their weight, weighted sum and weighted sum of
    squares (so each point may stand for a whole bin). Returns the start
    index of every group after the first. Dynamic programming over prefix
    sums, ``O(k n^2)`` on the ``n`` points given.
    """
    n = len(weight)
    k = min(k, n)
    cw = np.concatenate([[0.0], np.cumsum(weight)])
    cs = np.concatenate([[0.0], np.cumsum(total)])
    cq = np.concatenate([[0.0], np.cumsum(squares)])

    def cost(i, j):  # points i..j-1, vectorised over i
        w = cw[j] - cw[i]
        s = cs[j] - cs[i]
        with np.errstate(divide="ignore", invalid="ignore"):
            c = (cq[j] - cq[i]) - np.where(w > 0, s * s / w, 0.0)
        return np.maximum(c, 0.0)

    best = np.full((k + 1, n + 1), np.inf)
    arg = np.zeros((k + 1, n + 1), dtype=np.int64)
    best[0, 0] = 0.0
    for g in range(1, k + 1):
        for j in range(g, n + 1):
            i = np.arange(g - 1, j)
            c = best[g - 1, i] + cost(i, j)
            m = int(np.argmin(c))
            best[g, j] = c[m]
            arg[g, j] = i[m]
    cuts, j = [], n
    for g in range(k, 0, -1):
        j = int(arg[g, j])
        cuts.append(j)
    return sorted(cuts)[1:]


def kmeans_heat_tiers(snapshots: DataFrame, k: int = 6, bins: int = 4096) -> DataFrame:
    """Six heat tiers from one-dimensional k-means on ``x = ln(room_hot)``.

    1. Every positive heat value is collapsed to ``(x, weight)``; this small
       table is stored once, so the snapshots are scanned only twice in all
       (here and for the final labels).
    2. ``x`` is summarised in a histogram (count, sum and sum of squares per
       bucket), a result of fixed size. Its ``bins`` equal-width buckets are cut
       again at quantiles of the distinct values, so that close values are told
       apart however far away others lie.
    3. The buckets are split into ``k`` runs by exact dynamic programming on
       the within-group sum of squares. In one dimension optimal groups are
       intervals, so this is the k-means optimum up to where inside a bucket
       a boundary falls.

    Rows with heat of 0 or below get ``x`` null and label 0. Groups from
    coldest to hottest get labels 0, 4, 3, 1, 5, 2.
    """
    x = F.log(F.col("room_hot").cast("double"))
    points = (snapshots.where(F.col("room_hot") > 0).groupBy("room_hot")
              .agg(F.count(F.lit(1)).cast("double").alias("w"))
              .select(x.alias("x"), "w"))
    points = checkpointed(points)
    lo, hi = points.agg(F.min("x"), F.max("x")).first()
    labels = F.array(*[F.lit(i) for i in COLDEST_TO_HOTTEST])
    if lo is None:
        group = F.lit(0)
    else:
        width = (hi - lo) / bins if hi > lo else 1.0
        parts = bins // 2
        cuts = points.approxQuantile("x", [i / parts for i in range(1, parts)], 0.1 / parts)
        splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
        points = Bucketizer(splits=splits, inputCol="x", outputCol="part").transform(points)
        bucket = F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1))
        hist = (points.groupBy(bucket.alias("b"), "part")
                .agg(F.min("x").alias("x"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("x")).alias("s"),
                     F.sum(F.col("w") * F.col("x") * F.col("x")).alias("q"))
                .orderBy("x").collect())
        starts = [hist[i].x for i in optimal_groups(np.array([r.w for r in hist]),
                                                    np.array([r.s for r in hist]),
                                                    np.array([r.q for r in hist]), k)]
        group = sum((F.when(x >= start, 1).otherwise(0) for start in starts), F.lit(0))
    label = F.when(F.col("room_hot") > 0, F.get(labels, group)).otherwise(F.lit(0))
    return snapshots.select("room_id", "day", "hour", "room_hot",
                            F.when(F.col("room_hot") > 0, x).alias("x"),
                            label.cast("int").alias("label"))


