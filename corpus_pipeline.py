"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it has left. All but the
last return documents with the columns they came with; the last returns the
pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomheat.llm import near_duplicates, packing, quality_model, quality_rules, repeats
from roomheat.llm.bpe import tokenizer_path
from roomheat.llm.storage import documents, stored
from roomheat.sources.tables import table_path

#: Bytes from which a passage counts as repeated: less than fifty words take.
PASSAGE_BYTES = 200


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep the quality rules."""
    return quality_rules.keep_good(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier accepts; it learns from all labelled documents."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality_model.keep_accepted(docs, documents(spark, sf_dir), labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere."""
    return repeats.without_repeats(docs, PASSAGE_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return packing.pack_texts(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_outliers),
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result stored for the next stage."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
