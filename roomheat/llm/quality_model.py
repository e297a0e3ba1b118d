"""A learned quality score for documents.

Text statistics go through random Fourier features, which approximate a
Gaussian kernel, and a ridge regression on the labels. Every task sums its own
part of the normal equations; Spark adds the parts cell by cell, so only one
matrix of fixed size reaches the driver. Isotonic regression on labelled rows
that the ridge has not seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.llm.storage import documents, stored
from roomheat.llm.text_statistics import with_statistics
from roomheat.sources.tables import table_path

FOLDS = 5
CALIBRATION_FOLD = 1
FEATURES = 160
KERNEL_WIDTH = 2.0
RIDGE = 1e-4
SEED = 7
SCORE_STEPS = 2000
ACCEPT_FROM = 0.3
COUNTS = ["n_words", "word_chars", "n_lines", "n_symbols", "n_repeat_words", "n_dup_lines",
          "n_upper", "n_marks"]
#: Given to every document where there is nothing to learn from.
UNDECIDED = 0.5


@dataclass
class Model:
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        if not len(self.scores):
            return np.full(len(rows), UNDECIDED)
        return np.interp(fourier(rows) @ self.weights, self.scores, self.chances)


def fold(doc_id: str = "doc_id") -> Column:
    """A document's fold by its id; fold 0 is held out from learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def fourier(rows: pd.DataFrame) -> np.ndarray:
    """Random Fourier features of the statistics, with a constant in front."""
    words = np.maximum(rows["n_words"].to_numpy(float), 1)
    chars = np.maximum(rows["word_chars"].to_numpy(float), 1)
    lines = np.maximum(rows["n_lines"].to_numpy(float), 1)
    x = np.column_stack([
        np.log(words) / 4, 2 * np.log(chars / words), np.sqrt(rows["n_symbols"] / words),
        np.sqrt(rows["n_repeat_words"] / words), np.sqrt(rows["n_dup_lines"] / lines),
        2 * np.sqrt(rows["n_upper"] / chars), np.sqrt(rows["n_marks"] / words)])
    rng = np.random.default_rng(SEED)
    direction = rng.normal(size=(x.shape[1], FEATURES)) * KERNEL_WIDTH
    phase = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos(x @ direction + phase) * np.sqrt(2 / FEATURES)
    return np.column_stack([np.ones(len(x)), waves])


def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task's sums of products of features and label, as cells of the upper triangle."""
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    for rows in batches:
        x = np.column_stack([fourier(rows), rows["label"]])
        total += x.T @ x
    i, j = np.triu_indices(len(total))
    yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})


def pool_violators(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the centres and means of the pooled blocks."""
    blocks: list[list[float]] = []
    for s, y, w in zip(score, label, weight):
        blocks.append([s * w, y * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def usable(labels: DataFrame) -> DataFrame:
    """The labels to learn from: none of fold 0, and one a document, the mean of its labels."""
    return (labels.where(F.col("quality").isNotNull() & (fold() != 0))
            .groupBy("doc_id").agg(F.avg("quality").alias("label")))


def fit(counted: DataFrame, labels: DataFrame) -> Model:
    """Learn from the statistics in ``counted`` and ``labels`` (``doc_id, quality``).

    Without any usable label the model gives every document the same score.
    """
    rows = stored(counted.join(usable(labels), "doc_id").withColumn("fold", fold()), "quality-labels")
    cells = (rows.where(F.col("fold") != CALIBRATION_FOLD).drop("doc_id", "fold")
             .mapInPandas(normal_equations, "i int, j int, value double")
             .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    total[cells["i"], cells["j"]] = total[cells["j"], cells["i"]] = cells["value"]
    n = total[0, 0]
    if not n:
        return Model(np.zeros(FEATURES + 1), np.empty(0), np.empty(0))
    weights = np.linalg.solve(total[:-1, :-1] + RIDGE * n * np.eye(FEATURES + 1), total[:-1, -1])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            step = np.round((fourier(part) @ weights).clip(-1, 2) * SCORE_STEPS)
            yield pd.DataFrame({"step": step.astype(int), "label": part["label"]})

    held = rows.where(F.col("fold") == CALIBRATION_FOLD)
    steps = (held.drop("doc_id", "fold").mapInPandas(scored, "step int, label double")
             .groupBy("step").agg(F.avg("label").alias("label"), F.count("*").alias("n"))
             .orderBy("step").toPandas())
    if steps.empty:
        return Model(weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return Model(weights, *pool_violators(steps["step"].to_numpy() / SCORE_STEPS,
                                          steps["label"].to_numpy(), steps["n"].to_numpy()))


def score(model: Model) -> Column:
    """The score of a row with text statistics."""
    predict = F.pandas_udf(lambda rows: pd.Series(model.predict(rows)), "double")
    return predict(F.struct(*COUNTS))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The score of every document, higher where a good label is likelier."""
    counted = stored(with_statistics(documents(spark, sf_dir), "doc_id"), "quality-counts")
    model = fit(counted, spark.read.parquet(table_path(sf_dir, "labels")))
    return counted.select("doc_id", score(model).alias("score")).select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))


def keep_accepted(docs: DataFrame, examples: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learnt from ``examples`` and ``labels`` accepts.

    Repeated rows are judged alike, and extra columns stay. An empty table stays empty.
    Of the examples, only the texts of labelled ones are looked at.
    """
    labelled = examples.join(usable(labels).select("doc_id"), "doc_id", "left_semi")
    model = fit(with_statistics(labelled, "doc_id"), labels)
    counted = with_statistics(docs.select(F.struct(*docs.columns).alias("row"), "text"), "row")

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = model.predict(batch.select(COUNTS).to_pandas()) >= ACCEPT_FROM
            yield batch.select(["row"]).filter(pa.array(good))

    return counted.mapInArrow(accepted, counted.select("row").schema).select("row.*")
