"""Near-duplicate embeddings: links between vectors of a label with a cosine of 0.93 or more.

Spherical k-means, fitted on a bounded sample, divides the vectors into cells.
Every vector is compared with the vectors of the few cells whose centres are
nearest, so the work grows with the number of vectors. A link between vectors that
are in each other's way to no near cell is missed; among planted links of cosine
0.93 and more that is less than one in a hundred. In exact mode, every cell that a
link could reach is searched: with a linked vector in another cell, a vector's
similarities to the two centres differ by at most the distance of the vectors times
that of the centres.

Cells are compared in blocks of matrix products, so a crowded cell is spread
over many tasks, and only counts and one edge a vector leave a task, never the
pairs.

Equal vectors are compared once, with their number as weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.llm.links import components, in_block_pairs, least_connected
from roomheat.llm.storage import stored
from roomheat.sources.tables import table_path

LEAST_COSINE = 0.93
#: The cells are fitted on about so many vectors, and on so many for each cell at least.
SAMPLE = 20_000
SAMPLE_PER_CELL = 40
PER_CELL = 2_000
#: All tasks hold the centres, and the similarities of some vectors to them, in so much memory.
CENTRE_BYTES = 64 << 20
#: Cells in which a vector looks for links, its own included.
NEAREST_CELLS = 3
BLOCK_ROWS = 1024
#: The greatest distance of linked unit vectors.
REACH = (2 - 2 * LEAST_COSINE) ** 0.5
ROUNDING = 1e-6
SEED = 5


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector has a direction: no null or infinite component, and not only zeros."""
    squares = F.aggregate(F.col(embedding).cast("array<double>"), F.lit(0.0),
                          lambda total, x: total + x * x)
    return F.coalesce((squares > 0) & (squares < float("inf")) & ~F.isnan(squares), F.lit(False))


def centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Unit centres of the cells for each length of vector."""
    found = {}
    for size, n in vectors.groupBy("size").agg(F.count("*")).collect():
        cells = min(CENTRE_BYTES // (8 * size), n // PER_CELL)
        found[size] = np.ones((1, size)) / np.sqrt(size)
        if cells > 1:
            share = max(SAMPLE, SAMPLE_PER_CELL * cells) / n
            sample = vectors.where(F.col("size") == size).sample(min(1.0, share), seed=SEED)
            sample = stored(sample.select(array_to_vector("embedding").alias("features")), "cells")
            model = KMeans(k=cells, distanceMeasure="cosine", maxIter=5, seed=SEED).fit(sample)
            middle = np.array(model.clusterCenters())
            found[size] = middle / np.linalg.norm(middle, axis=1, keepdims=True)
    return found


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cells_to_search(close: np.ndarray, middle: np.ndarray, nearest: int | None) -> list[np.ndarray]:
    """For each row of similarities to the centres, its own cell and the others to search.

    Without ``nearest``, these are all cells of lower number that a link could reach.
    """
    home = close.argmax(axis=1)
    if nearest:
        count = min(nearest, close.shape[1])
        found = np.argpartition(-close, count - 1, axis=1)[:, :count]
        return [np.append(own, cells[cells != own]) for own, cells in zip(home, found)]
    apart = np.sqrt(np.maximum(0, 2 - 2 * middle @ middle[home].T)).T
    near = close.max(axis=1, keepdims=True) - close <= REACH * apart + ROUNDING
    return [np.append(own, np.flatnonzero(others[:own])) for own, others in zip(home, near)]


def in_cells(vectors: DataFrame, nearest: int | None) -> DataFrame:
    """Adds ``cell``, once for each of the cells ``searched``, of which the first is a vector's own."""
    known = centres(vectors)

    @F.pandas_udf("array<int>")
    def cells(embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embedding), index=embedding.index, dtype=object)
        for size, rows in embedding.groupby(embedding.map(len)):
            middle = known[size]
            at_once = max(1, CENTRE_BYTES // (8 * len(middle)))
            for start in range(0, len(rows), at_once):
                part = rows.iloc[start:start + at_once]
                found = cells_to_search(unit(part) @ middle.T, middle, nearest)
                for index, searched in zip(part.index, found):
                    out[index] = searched.tolist()
        return out

    return (vectors.withColumn("searched", cells("embedding"))
            .withColumn("cell", F.explode("searched")))


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """One pair of blocks: how many vectors each is linked to, and the least it is connected to.

    Two vectors that search each other's cells meet twice. They count in the cell of
    the lower number.
    """
    x, left, right = unit(rows["embedding"]), rows["left"].iloc[0], rows["right"].iloc[0]
    block, cell = rows["block"].to_numpy(), rows["cell"].iloc[0]
    own = np.array([searched[0] for searched in rows["searched"]])
    linked = (x @ x.T >= LEAST_COSINE) & ((own == cell)[:, None] | (own == cell)[None, :])
    np.fill_diagonal(linked, False)
    if left != right:
        linked &= block[:, None] != block[None, :]
    searched, by = np.concatenate(rows["searched"]), np.repeat(
        np.arange(len(rows)), rows["searched"].map(len))
    for lower in np.unique(own[own < cell]):
        there, counted = own == lower, np.zeros(len(rows), bool)
        counted[by[searched == lower]] = True
        counted &= own == cell
        linked[np.ix_(counted, there)] = linked[np.ix_(there, counted)] = False
    names = rows["vector"].to_numpy()
    found = pd.DataFrame({"vector": names, "links": linked @ rows["copies"].to_numpy(),
                          "least": least_connected(linked, names)})
    return found[found["links"] > 0]


def linked_vectors(table: DataFrame, nearest: int | None = NEAREST_CELLS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``table``.

    Needs ``vec_id``, ``embedding`` and ``label``. A vector is linked only to
    vectors of its own label and length. Without a label or a direction it has
    no link. Each row counts as a vector of its own, also when its id repeats. Links are
    sought in the ``nearest`` cells; with None, all links are found, which on a large
    table compares nearly all vectors.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                        "label").withColumn(
        "vector", F.when(usable() & F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    rows = stored(rows, "embeddings")
    vectors = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
        .withColumn("size", F.size("embedding")), "embeddings")
    celled = in_cells(vectors, nearest).withColumn("group", F.xxhash64("label", "size", "cell"))
    found = stored(in_block_pairs(celled, "group", "vector", BLOCK_ROWS)
                   .groupBy("group", "left", "right")
                   .applyInPandas(compare, "vector long, links long, least long"), "embeddings")
    counts = found.groupBy("vector").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vector").alias("a"), F.col("least").alias("b")))
    known = stored(vectors.select("vector", "vec_id", "copies").join(counts, "vector", "left")
                   .join(groups.withColumnRenamed("node", "vector"), "vector", "left")
                   .select("vector", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                           .alias("n_links"), F.coalesce("component", "vector").alias("component")),
                   "embeddings")
    least = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = known.join(least, "component").select("vector", "n_links", "component_id")
    return (rows.select("vec_id", "vector").join(named, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The links and the group of every embedding."""
    return linked_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
