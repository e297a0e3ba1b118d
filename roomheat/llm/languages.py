"""The language of a text, from its character n-grams.

A text becomes the TF-IDF weights of its runs of one to three letters, hashed
into a fixed number of buckets. Document frequencies are counted over every
labelled document. A multinomial logistic regression is trained on a bounded
sample with the follow-the-regularised-leader rule, whose elastic-net penalty
keeps it sparse: each of a few tasks goes through its share, and their weights
are averaged. One temperature, fitted on documents set aside, turns the outputs
into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.llm.storage import documents, stored

FOLDS, HELD_OUT_FOLD = 4, 2
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
LONGEST_RUN = 3
#: Documents of one language that the regression is trained on, about; all count towards the IDF.
SAMPLE_PER_LANGUAGE = 2000
SET_ASIDE = 0.2
TRAINING_TASKS = 4
EPOCHS = 3
STEP, STEP_DAMPING, L1, L2 = 0.5, 1.0, 0.01, 0.01
SEED = 11
SLICE_CHARS = 1 << 20
UNKNOWN = "und"
BLANK = 32


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    codes = np.full(0x110000, BLANK, np.uint32)
    for c in range(0x110000):
        if (letter := chr(c)).isalpha():
            codes[c] = ord(letter.lower()[0])
    return codes


def run_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's runs of letters occur in a text; None if it has no letter."""
    total, letters = np.zeros(BUCKETS), False
    for start in range(0, len(text or ""), SLICE_CHARS):
        piece = text[start:start + SLICE_CHARS + LONGEST_RUN - 1]
        codes = letter_codes()[np.frombuffer(piece.encode("utf-32-le", "replace"), "<u4")]
        letters = letters or bool((codes != BLANK).any())
        run = np.zeros(len(codes), np.uint32)
        for size in range(1, LONGEST_RUN + 1):
            run = (run[:len(codes) - size + 1] + np.uint32(size)) * np.uint32(0x9E3779B1)
            run ^= codes[size - 1:]
            mixed = run * np.uint32(0x85EBCA6B)
            total += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return total if letters else None


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> np.ndarray | None:
        """TF-IDF weights of unit length."""
        counts = run_counts(text)
        if counts is None:
            return None
        x = np.log1p(counts) * self.idf
        return x / max(np.linalg.norm(x), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        x = self.features(text) if self.languages else None
        if x is None:
            return UNKNOWN, 0.0
        chances = softmax(x @ self.weights / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fold(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task's number of documents with each bucket."""
    found = np.zeros(BUCKETS, np.int64)
    for rows in batches:
        for text in rows["text"]:
            counts = run_counts(text)
            if counts is not None:
                found += counts > 0
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": found})


def follow_the_leader(model: Model, rows: pd.DataFrame) -> np.ndarray:
    """Weights learnt from one task's rows."""
    z = np.zeros((BUCKETS, len(model.languages)))
    squares = np.zeros_like(z)
    number = {lang: n for n, lang in enumerate(model.languages)}
    seen = [(np.flatnonzero(x).astype(np.int32), x[x > 0].astype(np.float32), number[lang])
            for text, lang in zip(rows["text"], rows["lang"])
            if (x := model.features(text)) is not None]

    def leader(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        damping = (STEP_DAMPING + np.sqrt(squares)) / STEP + L2
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / damping

    rng = np.random.default_rng(SEED)
    for _ in range(EPOCHS):
        for n in rng.permutation(len(seen)):
            at, x, truth = seen[n]
            weights = leader(z[at], squares[at])
            error = softmax(x @ weights)
            error[truth] -= 1
            slope = np.outer(x, error)
            more = squares[at] + slope ** 2
            z[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / STEP * weights
            squares[at] = more
    return leader(z, squares)


def fit(labelled: DataFrame) -> Model:
    """Learn from ``text`` and ``lang``; rows without a language are left out.

    Without any labelled row the model knows no language.
    """
    labelled = labelled.where("lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)))
    found = (labelled.select("text").mapInPandas(document_frequencies, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas().set_index("bucket")["n"])
    n = sum(sizes.values())
    model = Model(languages, np.log((1 + n) / (1 + found.sort_index().to_numpy())) + 1,
                  np.zeros((BUCKETS, len(languages))))
    share = F.coalesce(*(F.when(F.col("lang") == lang, min(1.0, SAMPLE_PER_LANGUAGE / size))
                         for lang, size in sizes.items()))
    sample = stored(labelled.where(F.rand(SEED) < share).withColumn("draw", F.rand(SEED + 1)),
                    "languages")

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "lang": []}), *batches])
        if len(rows):
            weights = follow_the_leader(model, rows).astype("<f4").tobytes()
            yield pd.DataFrame({"n": [len(rows)], "weights": [weights]})

    parts = (sample.where(F.col("draw") >= SET_ASIDE).select("text", "lang")
             .repartition(TRAINING_TASKS).mapInPandas(train, "n long, weights binary").collect())
    for part in parts:
        share_of_rows = part["n"] / sum(p["n"] for p in parts)
        model.weights += share_of_rows * np.frombuffer(part["weights"], "<f4").reshape(
            model.weights.shape)

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            known = [(x @ model.weights, lang) for text, lang in zip(rows["text"], rows["lang"])
                     if (x := model.features(text)) is not None]
            yield pd.DataFrame({"out": [list(out) for out, _ in known],
                                "truth": [languages.index(lang) for _, lang in known]})

    held = (sample.where(F.col("draw") < SET_ASIDE)
            .mapInPandas(outputs, "out array<double>, truth int").toPandas())
    if len(held):
        model.temperature = best_temperature(np.stack(held["out"]), held["truth"].to_numpy())
    return model


def best_temperature(outputs: np.ndarray, truth: np.ndarray) -> float:
    """The temperature under which the true classes are likeliest."""
    def loss(temperature: float) -> float:
        chances = softmax(outputs / temperature)[np.arange(len(truth)), truth]
        return -np.log(np.maximum(chances, 1e-12)).mean()

    return float(min(np.geomspace(0.05, 20, 200), key=loss))


def predict(model: Model) -> Column:
    """A struct ``lang_pred, score`` for the column ``text``, whole texts being read."""
    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return run("text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document.

    A text that is null or has no letter is ``und``, with a score of 0.
    """
    docs = documents(spark, sf_dir)
    model = fit(docs.where(F.coalesce(fold(), F.lit(0)) != HELD_OUT_FOLD))
    return (docs.select("doc_id", F.coalesce(fold() == HELD_OUT_FOLD, F.lit(False))
                        .alias("held_out"), predict(model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
