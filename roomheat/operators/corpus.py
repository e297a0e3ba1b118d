"""The title corpus: batching room titles, tokenizing them and weighting terms.

Titles of each category are ordered by day and title, numbered, and cut
into batches of 200 (the first title is skipped and the partial last batch
dropped, as the corpus job always did). Each batch becomes one document.

Numbering is done without sorting a whole category in one task: identical
titles of a day are first collapsed with a count, the collapsed keys are
range-partitioned so that any category or day can span several tasks, each
task's offset inside its category comes from a small table of per-task
totals, and positions are then generated back from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomheat.functions.text import tagged_tokens, words
from roomheat.sources.workspace import checkpointed

# Positions generated by one task at most, for a title repeated very often.
POSITION_CHUNK = 10_000


def title_counts(snapshots: DataFrame, size: int = 200) -> DataFrame:
    """Titles per category and the whole batches of ``size`` they make."""
    return (snapshots.groupBy("game_name").agg(F.count(F.lit(1)).alias("n_titles"))
            .withColumn("n_batches", F.floor(F.col("n_titles") / size).cast("bigint")))


def title_keys(snapshots: DataFrame) -> DataFrame:
    """Distinct (category, day, title) with the number of rows holding each."""
    return (snapshots.groupBy("game_name", "day", "room_name")
            .agg(F.count(F.lit(1)).alias("_c")))


def batch_title_keys(keys: DataFrame, size: int = 200, skip: int = 1,
                     keep_tail: bool = False) -> DataFrame:
    """``batch_titles`` from the output of ``title_keys``.

    The keys are range-partitioned on (category, day, title), so a busy
    category or day is split over several tasks, and stored once. Each task
    numbers its own run of keys; the offset of every run within its
    category comes from a small table of per-task totals.
    """
    n = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(
        keys.repartitionByRange(n, "game_name", "day", "room_name")
        .select("game_name", "day", "room_name", "_c", F.spark_partition_id().alias("_p")))
    runs = ranged.groupBy("_p", "game_name").agg(F.sum("_c").alias("_run_n"))
    earlier_runs = Window.partitionBy("game_name").orderBy("_p") \
        .rowsBetween(Window.unboundedPreceding, -1)
    run_start = runs.select(
        "_p", "game_name",
        F.coalesce(F.sum("_run_n").over(earlier_runs), F.lit(0)).alias("_run_start"),
        F.sum("_run_n").over(Window.partitionBy("game_name")).alias("_n"))
    in_run = Window.partitionBy("_p", "game_name").orderBy("day", "room_name") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.withColumn("_in_run", F.coalesce(F.sum("_c").over(in_run), F.lit(0)))
              .join(run_start, ["_p", "game_name"]))
    n_batches = F.floor(F.col("_n") / size)
    first = F.col("_run_start") + F.col("_in_run")
    lo = F.greatest(first, F.lit(skip))
    hi = first + F.col("_c") - 1
    if not keep_tail:
        hi = F.least(hi, n_batches * size + skip - 1)
    ranges = starts.where(lo <= hi).select("game_name", "day", "room_name", "_c",
                                           lo.alias("_lo"), hi.alias("_hi"))
    often = F.col("_c") > POSITION_CHUNK
    positions = ranges.where(~often).select(
        "game_name", "day", "room_name", F.explode(F.sequence("_lo", "_hi")).alias("pos"))
    if not ranged.where(often).isEmpty():
        # A title repeated very often would otherwise be expanded by one task:
        # cut its positions into chunks and spread the chunks first.
        chunk = F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.lit(POSITION_CHUNK)))
        chunks = (ranges.where(often)
                  .select("game_name", "day", "room_name", "_hi", chunk.alias("_from"))
                  .repartition(n))
        positions = positions.union(chunks.select(
            "game_name", "day", "room_name",
            F.explode(F.sequence(F.col("_from"),
                                 F.least(F.col("_hi"), F.col("_from") + POSITION_CHUNK - 1)))))
    return positions.select(
        "game_name", F.floor((F.col("pos") - skip) / size).cast("int").alias("batch"),
        F.col("pos").cast("bigint"), "day", "room_name")


def batch_titles(snapshots: DataFrame, size: int = 200, skip: int = 1,
                 keep_tail: bool = False) -> DataFrame:
    """Numbers each category's titles by day and title and assigns batches.

    ``pos`` is the 0-based position, ``batch = floor((pos - skip) / size)``.
    Without ``keep_tail`` only whole batches are kept.
    """
    return batch_title_keys(title_keys(snapshots), size, skip, keep_tail)


def title_documents(batched: DataFrame, sep: str = "") -> DataFrame:
    """One document per category batch: its titles joined in position order."""
    ordered = F.sort_array(F.collect_list(F.struct("pos", "room_name")))
    return (batched.groupBy("game_name", "batch").agg(ordered.alias("_t"))
            .select("game_name", "batch",
                    F.array_join(F.transform("_t", lambda t: t["room_name"]), sep).alias("text")))


def tokenize_titles(docs: DataFrame) -> DataFrame:
    """Adds the tagged tokens of each document as ``items``."""
    return docs.select("game_name", "batch", tagged_tokens(F.col("text")).alias("items"))


def drop_punctuation(tokenized: DataFrame) -> DataFrame:
    """Keeps the non-punctuation token texts of each document, in order."""
    return tokenized.select("game_name", "batch", words(F.col("items")).alias("tokens"))


def corpus_lines(docs: DataFrame) -> DataFrame:
    """``category&`` then the tokens from last to first, each followed by a space."""
    body = F.array_join(F.transform(F.reverse("tokens"), lambda t: F.concat(t, F.lit(" "))), "")
    return docs.select("game_name", "batch",
                       F.concat(F.col("game_name"), F.lit("&"), body).alias("value"))


def title_corpus(keys: DataFrame, size: int = 200, skip: int = 1,
                 keep_tail: bool = False, sep: str = "") -> DataFrame:
    """Token lists of every title document from ``title_keys``: batch, join, tokenize,
    drop punctuation."""
    docs = title_documents(batch_title_keys(keys, size, skip, keep_tail), sep)
    return drop_punctuation(tokenize_titles(docs))


def title_tfidf(docs: DataFrame) -> DataFrame:
    """TF-IDF of every term of every document.

    ``tf`` is the raw count, ``idf = ln((N + 1) / (df + 1))`` with ``N`` the
    number of documents, documents without tokens included.
    """
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    tf = (docs.select("game_name", "batch", F.explode("tokens").alias("term"))
          .groupBy("game_name", "batch", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((n_docs + 1).cast("double") / (F.col("df") + 1))
    return (tf.join(df, "term")
            .select("game_name", "batch", "term", "tf", "df", idf.alias("idf"))
            .withColumn("tfidf", F.col("tf") * F.col("idf")))


def top_tfidf_terms_per_category(tfidf: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms of each category with the highest summed TF-IDF.

    Scores are compared after rounding to 9 decimals, so terms whose sums
    differ only by floating-point noise are ordered by the term itself.
    """
    scores = tfidf.groupBy("game_name", "term").agg(F.sum("tfidf").alias("score"))
    w = Window.partitionBy("game_name").orderBy(F.desc(F.round("score", 9)), F.asc("term"))
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("game_name", "rank", "term", "score"))


def term_frequency_by_category(snapshots: DataFrame) -> DataFrame:
    """Occurrences of each title term per category, and titles containing it.

    Each distinct title of a category is tokenized once and weighted by how
    often it was sighted; its terms are counted by aggregation, so a very
    long title costs time in proportion to its length.
    """
    titles = (snapshots.groupBy("game_name", "room_name")
              .agg(F.count(F.lit(1)).alias("_c")))
    terms = titles.select("game_name", "room_name", "_c",
                          F.explode(words(tagged_tokens(F.col("room_name")))).alias("term"))
    per_title = (terms.groupBy("game_name", "room_name", "term")
                 .agg(F.count(F.lit(1)).alias("_occ"), F.max("_c").alias("_c")))
    return (per_title.groupBy("game_name", "term")
            .agg(F.sum(F.col("_occ") * F.col("_c")).cast("bigint").alias("n"),
                 F.sum("_c").cast("bigint").alias("n_titles")))


def title_word_lift(snapshots: DataFrame) -> DataFrame:
    """How much hotter rooms are under titles with a term than under their other titles.

    Each room is compared with itself only, so a term isn't credited with the rooms
    that like to use it. ``lift`` is the mean, over the ``n_rooms`` that were seen both
    with the term and without it, of mean heat with it by mean heat without it.

    Titles are collapsed to one row a room first. The heat without a term is what
    remains of the room's total, so no room is paired with its other titles.
    """
    titles = (snapshots.where(F.col("room_hot") > 0).groupBy("room_id", "room_name")
              .agg(F.sum("room_hot").alias("hot"), F.count(F.lit(1)).alias("n")))
    rooms = titles.groupBy("room_id").agg(F.sum("hot").alias("all_hot"), F.sum("n").alias("all_n"))
    terms = F.array_distinct(words(tagged_tokens(F.col("room_name"))))
    with_term = (titles.select("room_id", "hot", "n", F.explode(terms).alias("term"))
                 .groupBy("room_id", "term").agg(F.sum("hot").alias("hot"), F.sum("n").alias("n")))
    without_hot, without_n = F.col("all_hot") - F.col("hot"), F.col("all_n") - F.col("n")
    own_lift = (F.col("hot") / F.col("n")) / (without_hot / without_n)
    return (with_term.join(rooms, "room_id").where(without_n > 0)
            .groupBy("term").agg(F.count(F.lit(1)).alias("n_rooms"), F.avg(own_lift).alias("lift")))
