"""Quality rules: fixed limits, then robust multivariate outliers.

Every document becomes a vector of transformed text statistics. For each
language and source the minimum-covariance-determinant estimate gives the
centre and spread of its most concentrated three quarters: starting from
medians, concentration steps alternate between keeping the nearest documents
and re-estimating mean and covariance from them. A document is rejected when
its Mahalanobis distance from its group's estimate is out of any doubt.

Only SQL functions are used. Estimates are one small row a group; documents
are aggregated in place and never gathered by group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.llm.storage import documents, stored
from roomheat.llm.text_statistics import with_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A source with fewer documents is judged by its language, a small language by all documents.
LEAST_GROUP = 100
KEPT_SHARE = 0.75
CONCENTRATION_STEPS = 3
#: Makes the covariance of the nearest three quarters agree with that of all, for a normal vector.
CONSISTENCY = 1.36
#: Squared distance; a normal vector of six values passes it once in about two million.
REJECT_ABOVE = 40.0
PERCENTILE_ACCURACY = 2000

#: Each statistic with the least standard deviation it is given. The floor keeps a group of
#: near-identical documents from making every other document an outlier.
STATISTICS = {
    "word_length": (F.log, "word_chars", "n_words", 0.1),
    "symbols": (F.sqrt, "n_symbols", "n_words", 0.1),
    "repeats": (F.sqrt, "n_repeat_words", "n_words", 0.15),
    "same_lines": (F.sqrt, "n_dup_lines", "n_lines", 0.15),
    "upper_case": (F.sqrt, "n_upper", "word_chars", 0.05),
    "marks": (F.sqrt, "n_marks", "n_words", 0.1),
}
SIZE = len(STATISTICS)
FLOORS = [floor for *_, floor in STATISTICS.values()]


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def vector() -> list[Column]:
    return [change(F.greatest(F.col(part), F.lit(1 if change is F.log else 0))
                   / F.greatest(F.col(whole), F.lit(1))).alias("x%d" % n)
            for n, (change, part, whole, _) in enumerate(STATISTICS.values())]


def with_groups(rows: DataFrame) -> DataFrame:
    """Adds ``estimate``, the group whose estimate judges a row: source, language or all.

    ``part_of`` has every group in use that a row belongs to. A small source's
    language is thereby estimated from all documents of the language. Only the groups
    are stored, so ``rows`` with whole documents are not written again.
    """
    source, lang, everything = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), "[]"
    sizes = rows.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"))
    langs = sizes.groupBy(F.col("lang").alias("l")).agg(
        F.sum("n").alias("in_lang"), F.min("n").alias("least_source"))
    least = langs.agg(F.min("in_lang").alias("least_lang"))
    own, large = F.col("n") >= LEAST_GROUP, F.col("in_lang") >= LEAST_GROUP
    chosen = (sizes.join(langs, F.col("lang").eqNullSafe(F.col("l"))).crossJoin(least)
              .select(F.col("lang").alias("l"), F.col("source").alias("s"),
                      F.when(own, source).when(large, lang).otherwise(everything).alias("estimate"),
                      F.array_compact(F.array(
                          F.when(own, source),
                          F.when(large & (F.col("least_source") < LEAST_GROUP), lang),
                          F.when(F.col("least_lang") < LEAST_GROUP, everything))).alias("part_of")))
    return rows.join(stored(chosen, "quality"), F.col("lang").eqNullSafe(F.col("l"))
                     & F.col("source").eqNullSafe(F.col("s")), "left").drop("l", "s")


def squared_distance() -> Column:
    """From the centre ``m*``, in units given by the lower triangle ``w*``."""
    total = F.lit(0.0)
    for i in range(SIZE):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col("w%d_%d" % (i, j)) * (F.col("x%d" % j) - F.col("m%d" % j))
        total = total + part * part
    return total


def first_estimate(rows: DataFrame) -> DataFrame:
    """Medians, with spreads from the quartiles and no correlation."""
    quartiles = rows.groupBy("estimate").agg(*(
        F.percentile_approx("x%d" % n, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY).alias("q%d" % n)
        for n in range(SIZE)))
    return quartiles.select("estimate", *(
        F.col("q%d" % n)[1].alias("m%d" % n) for n in range(SIZE)), *(
        (1 / F.greatest((F.col("q%d" % i)[2] - F.col("q%d" % i)[0]) / 1.349, F.lit(FLOORS[i]))
         if i == j else F.lit(0.0)).alias("w%d_%d" % (i, j))
        for i in range(SIZE) for j in range(i + 1)))


def concentrate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """One step: mean and covariance of the rows nearest to the last estimate."""
    away = rows.join(estimate, "estimate").select(
        "estimate", *("x%d" % n for n in range(SIZE)), squared_distance().alias("away"))
    limit = away.groupBy("estimate").agg(
        F.percentile_approx("away", KEPT_SHARE, PERCENTILE_ACCURACY).alias("limit"))
    near = away.join(limit, "estimate").where("away <= limit")
    moments = near.groupBy("estimate").agg(
        *(F.avg("x%d" % n).alias("m%d" % n) for n in range(SIZE)),
        *(F.covar_pop("x%d" % i, "x%d" % j).alias("c%d_%d" % (i, j))
          for i in range(SIZE) for j in range(i + 1)))
    return with_inverse_root(moments)


def with_inverse_root(moments: DataFrame) -> DataFrame:
    """The inverse of the covariance's Cholesky factor, row by row of the triangle.

    Each row is computed in a projection of its own from stored values above it.
    """
    out = moments
    for i in range(SIZE):
        for j in range(i + 1):
            value = F.col("c%d_%d" % (i, j)) * CONSISTENCY
            if i == j:
                value = value + FLOORS[i] ** 2
            for k in range(j):
                value = value - F.col("l%d_%d" % (i, k)) * F.col("l%d_%d" % (j, k))
            out = out.withColumn("l%d_%d" % (i, j),
                                 F.sqrt(value) if i == j else value / F.col("l%d_%d" % (j, j)))
    for i in range(SIZE):
        for j in range(i + 1):
            value = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                value = value - F.col("l%d_%d" % (i, k)) * F.col("w%d_%d" % (k, j))
            out = out.withColumn("w%d_%d" % (i, j), value / F.col("l%d_%d" % (i, i)))
    return out.select("estimate", *("m%d" % n for n in range(SIZE)),
                      *("w%d_%d" % (i, j) for i in range(SIZE) for j in range(i + 1)))


def judge(docs: DataFrame, *keep: str) -> DataFrame:
    """Every row of ``docs`` with its statistics and verdict.

    Needs ``text``, ``lang`` and ``source``; a null language or source is a
    group of its own. Returns the columns ``keep``, the statistics,
    ``base_failed``, ``away`` (squared distance, null where no document of the
    group passed the fixed limits) and ``kept``. A null or empty text fails
    the fixed limits; repeated rows get the same verdict.
    """
    counted = with_statistics(docs.select(
        F.struct(*keep).alias("row"), "text", "lang", "source"), "row", "lang", "source")
    rows = with_groups(stored(
        counted.select("*", base_failed().alias("base_failed"), *vector()), "quality"))
    passing = rows.where("not base_failed").select(
        F.explode("part_of").alias("estimate"), *("x%d" % n for n in range(SIZE)))
    estimate = stored(first_estimate(passing), "quality")
    for _ in range(CONCENTRATION_STEPS):
        estimate = stored(concentrate(passing, estimate), "quality")
    return (rows.join(estimate, "estimate", "left").withColumn("away", squared_distance())
            .select("row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "away",
                    (~F.col("base_failed") & (F.col("away") <= REJECT_ABOVE)).alias("kept")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    return judge(documents(spark, sf_dir), "doc_id")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text", "lang", "source")
    return judge(rows, "document").where("kept").select("document.*")
