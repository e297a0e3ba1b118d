"""Near-duplicate documents: all pairs of shingle sets with a Jaccard similarity of 0.75 or more.

Shingles have one order for all documents: frequent ones last. Two linked
documents share some of the first shingles of both, so only these prefixes are
joined:

1. Documents with the same set form a class, which is compared once.
2. A class whose prefix shares too few shingles with others can have no link.
3. Of the rest, two classes are candidates if their sizes allow a link, their
   prefixes share enough, what follows the last shared shingle is long enough
   (positional filter), and the two sets are spread alike over ranges of shingles
   (suffix filter). A shingle in many prefixes makes no pairs; it ties those
   classes together that might share nothing else. Tied classes are compared in
   blocks by such shingles alone, so that a passage found in many documents
   doesn't bring all of these into one family.
4. Candidates connected with each other form a family. Inside a family every
   pair of sets is compared exactly, once, in blocks. Small families share a block.

The filters lose no link, whatever the order of shingles is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomheat.llm.links import bundled, components, in_block_pairs, least_connected
from roomheat.llm.shingles import shingle_sets
from roomheat.llm.storage import documents, stored

#: Similarity as a fraction.
LEAST, OF = 3, 4
#: Beyond this many classes, a shared shingle ties them to one of them instead of pairing them.
PAIRED_CLASSES = 32
#: Shingles that are counted together before frequent ones are noted.
COUNTED_TOGETHER = 1 << 21
NOTED_FROM = 3
#: Frequent shingles make up at least this share of all each, which bounds their number.
FREQUENT_SHARE = 1e-6
FREQUENT_FROM = 30
TEXTS_AT_ONCE = 256
COLUMNS_AT_ONCE = 4096
#: Equal ranges of shingles whose sizes the suffix filter compares, as a power of two.
RANGE_BITS = 6


def least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` shares with any set linked to it, at least."""
    return -(-LEAST * n // OF)


def seen_overlap(n: int) -> int:
    """Common shingles that the prefix of a set of ``n`` is made to hold."""
    return min(least_overlap(n), 3 + n // 12)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles found in many documents, from counts over all of them, most frequent last.

    Counts are low for a shingle spread thinly over the tasks; that costs time only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *held]),
                                 return_counts=True)
            often = n >= NOTED_FROM
            return pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(n[often]),
                 pa.array(np.where(np.arange(often.sum()) == 0, size, 0))],
                ["shingle", "n", "total"])

        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                sets = shingle_sets(batch.column("text").slice(start, TEXTS_AT_ONCE).to_pylist())
                held += sets
                size += sum(map(len, sets))
                if size >= COUNTED_TOGETHER:
                    yield counted()
                    held, size = [], 0
        yield counted()

    noted = stored(docs.select("text").mapInArrow(run, "shingle long, n long, total long")
                   .groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("total").alias("total")),
                   "frequent")
    total = noted.agg(F.sum("total")).first()[0] or 0
    found = noted.where(F.col("n") >= max(FREQUENT_FROM, FREQUENT_SHARE * total))
    return found.orderBy("n", "shingle").select("shingle").toPandas()["shingle"].to_numpy(np.int64)


def prefixes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id, n_shingles, class, prefix, ranges`` of each set.

    ``class`` is the hash of the whole set, ``prefix`` its first shingles in their
    order, and ``ranges`` how many of all its shingles lie in each range of values.
    """
    by_value = np.argsort(frequent.view(np.uint64))
    values = frequent.view(np.uint64)[by_value]

    def prefix(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        keep = n - least_overlap(n) + seen_overlap(n)
        # Rare shingles come first, and the first ones are often enough.
        for part in (shingles[:2 * keep], shingles) if len(values) else ():
            at = np.searchsorted(values, part).clip(max=len(values) - 1)
            often = values[at] == part
            rare = part[~often]
            if len(rare) >= keep:
                return rare[:keep].view(np.int64)
            if len(part) == n:
                last = part[often][np.argsort(by_value[at[often]])]
                return np.concatenate([rare, last])[:keep].view(np.int64)
        return shingles[:keep].view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                sets = shingle_sets(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_hash(s) for s in sets], pa.int64()),
                     pa.array([prefix(s) for s in sets], pa.list_(pa.int64())),
                     pa.array([range_sizes(s) for s in sets], pa.list_(pa.int32()))],
                    ["doc_id", "n_shingles", "class", "prefix", "ranges"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, class long, prefix array<long>, ranges array<int>")


def range_sizes(shingles: np.ndarray) -> np.ndarray:
    """How many shingles have each value of their first ``RANGE_BITS`` bits."""
    first_bits = (shingles >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
    return np.bincount(first_bits, minlength=1 << RANGE_BITS).astype(np.int32)


def set_hash(shingles: np.ndarray) -> int | None:
    """One number for a set; none for an empty set, which is like no other."""
    if not len(shingles):
        return None
    weights = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return int((shingles * weights).sum(dtype=np.uint64).view(np.int64))


def seen(n: Column) -> Column:
    """``seen_overlap`` as a column."""
    return F.least(F.ceil(n * LEAST / OF), 3 + F.floor(n / 12))


def may_link(overlap: Column, n: Column, m: Column) -> Column:
    """Whether sets of ``n`` and ``m`` are linked if they share ``overlap`` shingles."""
    return overlap * (OF + LEAST) >= (n + m) * LEAST


def candidate_links(classes: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect any two classes which may be linked.

    ``classes`` has one row of ``class, n_shingles, prefix, ranges`` for each class.
    """
    by_shingle, by_class = Window.partitionBy("shingle"), Window.partitionBy("class")
    rows = classes.select("class", "n_shingles", F.posexplode("prefix").alias("at", "shingle"))
    shared = (rows.withColumn("low", F.min("class").over(by_shingle))
              .withColumn("high", F.max("class").over(by_shingle)).where("low != high"))
    enough = seen(F.ceil(F.col("n_shingles") * LEAST / OF))
    able = stored(shared.drop("low", "high").withColumn("common", F.count("*").over(by_class))
                  .where(F.col("common") >= enough).drop("common"), "prefixes")
    spread = stored(able.withColumn("classes", F.count("*").over(by_shingle)).withColumn(
        "low", F.min("class").over(by_shingle)), "prefixes")
    # Classes that share no rarer shingle share that many common ones, so only these are tied.
    many = F.col("classes") > PAIRED_CLASSES
    common = spread.where(many).groupBy("class").agg(F.count("*").alias("common"))
    able = spread.where(many).join(common, "class").where(F.col("common") >= enough)
    tied = components(able.select(F.col("class").alias("a"), F.col("low").alias("b")))
    tied = bundled(tied.select(F.col("node").alias("class"), F.col("component").alias("tie")), "tie")
    tied = (able.groupBy("class", "n_shingles").agg(F.collect_list("shingle").alias("shingles"))
            .join(tied, "class"))
    alike = (in_block_pairs(tied, "tie", "class").groupBy("tie", "left", "right")
             .applyInPandas(share_enough, "a long, b long"))
    member = F.struct("class", "n_shingles", F.coalesce("common", F.lit(0)).alias("common"), "at")
    lists = (spread.where(F.col("classes").between(2, PAIRED_CLASSES))
             .join(common, "class", "left").groupBy("shingle")
             .agg(F.sort_array(F.collect_list(member)).alias("of")))
    pairs = (lists.select(F.posexplode("of").alias("place", "x"), "of")
             .select("x", F.explode(F.expr("slice(of, place + 2, size(of))")).alias("y"))
             .where(F.least("x.n_shingles", "y.n_shingles") * OF
                    >= F.greatest("x.n_shingles", "y.n_shingles") * LEAST)
             .groupBy(F.col("x.class").alias("a"), F.col("y.class").alias("b"),
                      F.col("x.n_shingles").alias("n"), F.col("y.n_shingles").alias("m"),
                      F.least("x.common", "y.common").alias("unpaired"))
             .agg(F.count("*").alias("paired"),
                  F.min(F.least(F.col("x.n_shingles") - F.col("x.at"),
                                F.col("y.n_shingles") - F.col("y.at")) - 1).alias("after")))
    shares = F.col("paired") + F.col("unpaired")
    pairs = pairs.where((shares >= seen(F.least("n", "m")))
                        & may_link(shares + F.col("after"), F.col("n"), F.col("m")))
    ranges = classes.select("class", "ranges")
    pairs = (pairs.join(ranges.toDF("a", "of_a"), "a").join(ranges.toDF("b", "of_b"), "b")
             .where(may_link(F.expr("aggregate(zip_with(of_a, of_b, (i, j) -> least(i, j)), 0, "
                                    "(total, i) -> total + i)"), F.col("n"), F.col("m"))))
    return alike.union(pairs.select("a", "b"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` have in common, 0 for those in one set only."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = found[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        has[owner[lo:hi], column[lo:hi] - start] = 1
        both += has @ has.T
    return both.astype(np.int64)


def least_edges(linked: np.ndarray, names: np.ndarray) -> pd.DataFrame:
    """Edges from each name to the least one that it is connected to."""
    least = least_connected(linked, names)
    return pd.DataFrame({"a": names, "b": least})[names != least]


def share_enough(rows: pd.DataFrame) -> pd.DataFrame:
    """Edges between classes that may be linked by the common shingles of their prefixes alone."""
    n = rows["n_shingles"].to_numpy()
    less, more = np.minimum.outer(n, n), np.maximum.outer(n, n)
    least = np.minimum(-(-LEAST * less // OF), 3 + less // 12)
    linked = (shared_counts(list(rows["shingles"])) >= least) & (less * OF >= more * LEAST)
    return least_edges(linked, rows["class"].to_numpy())


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Exact links inside one pair of blocks, as edges to the least class each is connected to."""
    sets = shingle_sets(rows["text"])
    own = np.array([set_hash(s) == c for s, c in zip(sets, rows["class"])])
    rows, sets = rows[own], [s for s, o in zip(sets, own) if o]
    if not sets:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sizes = np.array([len(s) for s in sets])
    both = shared_counts(sets)
    linked = OF * both >= LEAST * (sizes[:, None] + sizes[None, :] - both)
    return least_edges(linked, rows["class"].to_numpy())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the least ``doc_id`` that a document is linked to over
    any number of steps. A text without words has no shingles and no links, so
    it is its own component; repeated rows are linked with each other.
    """
    sets = stored(prefixes(docs, frequent_shingles(docs)), "shingles")
    # Copies of a set would only repeat its prefix.
    classes = sets.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"),
        *(F.first(c).alias(c) for c in ("n_shingles", "prefix", "ranges")))
    families = components(candidate_links(classes))
    families = families.select(F.col("node").alias("class"), F.col("component").alias("family"))
    families = stored(bundled(families, "family"), "families")
    firsts = classes.select("class", "doc_id")
    members = firsts.join(families, "class")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    # Other texts under the same id come along, and are told apart in compare().
    texts = texts.withColumn("digest", F.xxhash64("text")).dropDuplicates(["class", "digest"])
    links = (in_block_pairs(texts, "family", "class", counted=families).groupBy("family", "left", "right")
             .applyInPandas(compare, "a long, b long"))
    groups = components(links).select(F.col("node").alias("class"), "component")
    least = stored(firsts.join(groups, "class", "left").select(
        "class", F.coalesce("component", "class").alias("component"), "doc_id"), "groups")
    named = least.join(least.groupBy("component").agg(F.min("doc_id").alias("component_id")),
                       "component").select("class", "component_id")
    return sets.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, sf_dir))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the least ``doc_id``.

    Repeated rows are one document; different texts under one id are several.
    """
    number = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(number.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("number"), F.col("component_id").alias("group"))
    ids = docs.select(number.alias("number"), F.col("doc_id").alias("id"))
    first = (ids.join(groups.distinct(), "number").groupBy("group")
             .agg(F.min_by("number", F.struct(F.col("id").isNull(), "id", "number")).alias("number"))
             .select("number"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), number.alias("number"))
    return rows.join(first, "number").dropDuplicates(["number"]).select("row.*")
