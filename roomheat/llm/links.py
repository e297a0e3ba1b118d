"""Pairwise comparison in blocks, and the groups that links connect."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomheat.llm.storage import stored

BLOCK_ROWS = 512


def bundled(rows: DataFrame, group: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with small groups put together into groups of about half a block.

    For comparisons that find nothing between rows of different groups: each call
    then compares many groups, which costs far less than a call for each.
    """
    bundles = max(1, -(-2 * rows.count() // block_rows))
    sizes = rows.groupBy(group).agg(F.count("*").alias("of_group"))
    small = F.col("of_group") * 2 <= block_rows
    return rows.join(sizes, group).withColumn(
        group, F.when(small, F.pmod(F.xxhash64(group), F.lit(bundles))).otherwise(F.col(group))
    ).drop("of_group")


def in_block_pairs(rows: DataFrame, group: str, number: str, block_rows: int = BLOCK_ROWS,
                   counted: DataFrame | None = None) -> DataFrame:
    """Copies of ``rows`` so that any two of one ``group`` meet in one pair of blocks.

    A group is cut into blocks of about ``block_rows`` by the hash of the unique
    column ``number``. Each row goes to every pair of blocks that has its own:
    columns ``left`` <= ``right`` name the pair, ``block`` the row's own. A group
    of one block is copied once. No task gets more than two blocks at a time.
    Where ``rows`` are costly, ``counted`` gives the groups' sizes in their place.
    """
    sizes = (rows if counted is None else counted).groupBy(F.col(group).alias("of")).agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    cut = rows.join(sizes, F.col(group) == F.col("of")).withColumn(
        "block", F.pmod(F.xxhash64(number), F.col("blocks")).cast("int"))
    other = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (other.withColumn("left", F.least("block", "other"))
            .withColumn("right", F.greatest("block", "other")).drop("of", "blocks", "other"))


def least_connected(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the least name that it is connected to."""
    names = names.copy()
    rows, columns = np.nonzero(linked)
    while len(rows):
        before = names.copy()
        np.minimum.at(names, rows, before[columns])
        if (names == before).all():
            break
    return names


def components(edges: DataFrame) -> DataFrame:
    """The least node that each linked node is connected to: ``node, component``.

    ``edges`` has columns ``a`` and ``b``; nodes without a link to another one do
    not appear. Every step hangs each node's neighbours on the least of them, first
    the greater neighbours and then the lesser ones, until only stars are left. A
    node's neighbours are never gathered in one place.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 32))).first())

    def least_neighbour(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    def downwards(a: Column, b: Column) -> list[Column]:
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    edges = stored(edges.where("a != b").select(*downwards(F.col("a"), F.col("b"))).distinct(),
                   "links")
    last = None
    while (now := state(edges)) != last:
        last = now
        both = edges.union(edges.select("b", "a"))
        hung = (both.join(least_neighbour(both), "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        hung = stored(hung, "links")
        least = hung.join(least_neighbour(hung), "a")
        edges = stored(
            least.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
