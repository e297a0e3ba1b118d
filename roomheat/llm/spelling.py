"""Groups of spelling variants, found through signatures of letter multisets.

Two words are near if one inserted, deleted or replaced character turns one into
the other. A word becomes a binary vector that has a place for each half of the
word, each letter and each repetition of it. Near words then differ in two places
at most, and only in one half, the one with the edit. So the places are parted by
half first and by groups of letters next, and exact signatures are enumerated:
all letters of the untouched half, with those letters of the other half that are
outside the groups where the differences may lie. Near words share one of them. An
equi-join on the signatures finds all candidates, and the words themselves decide.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomheat.llm.storage import documents, stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Common letters first, so that each group gets about as many letters of a word.
ALPHABET = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent a word's form has to be.
FORM_RATIO = 10
#: One run in so many is read with a character missing.
SLIP_EVERY = 31


def word_counts(docs: DataFrame, slip_every: int = SLIP_EVERY, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` over all texts, A-Z read as a-z.

    A checksum of the document's id and the run decides which runs lose a
    character, and which one. Shorter runs are never longer words, so they are
    left out before that.
    """
    runs = docs.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
        F.explode(F.regexp_extract_all("text", F.lit("[%s]{%d,}" % (LETTERS, least_letters)),
                                       F.lit(0))).alias("run"))
    runs = runs.select("doc", F.translate("run", UPPER, UPPER.lower()).alias("run"))
    check = F.crc32(F.concat("doc", F.lit(":"), "run"))
    at = (check % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at),
                       F.substring("run", at + 2, F.length("run")))
    word = F.when(check % slip_every == 0, slipped).otherwise(F.col("run"))
    return (runs.select(word.alias("word")).where(F.length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def letter_groups(groups: int, differences: int) -> list[str]:
    """The letters to leave out so that some choice leaves out all ``differences``."""
    parts = [ALPHABET[n::groups] for n in range(groups)]
    return ["".join(choice) for choice in combinations(parts, differences)]


def half_letters(size: Column) -> list[tuple[Column, Column]]:
    """(untouched, touched): a word's letters by half, for an edit in either half.

    ``size`` is the length of the shorter word of the pair.
    """
    def multiset(part: Column) -> Column:
        return F.array_join(F.array_sort(F.split(part, "")), "")

    word, whole, half = F.col("word"), F.length("word"), F.floor(size / 2).cast("int")
    first, last = half, size - half
    return [(multiset(F.substring(word, F.lit(1), first)),
             multiset(F.substring(word, first + 1, whole))),
            (multiset(F.substring(word, whole - last + 1, last)),
             multiset(F.substring(word, F.lit(1), whole - last)))]


def signatures(words: DataFrame) -> DataFrame:
    """One row for each word and signature: ``signature, longer, word, n``.

    ``longer`` is null for signatures that words of one length share, which differ in
    two places. Otherwise it tells on which side of a pair the word can stand.
    """
    found = []
    for longer, groups, differences in ((None, 4, 2), (True, 2, 1), (False, 2, 1)):
        size = F.length("word") - int(longer is True)
        for side, (untouched, touched) in enumerate(half_letters(size)):
            halves = words.select("word", "n", size.alias("size"), untouched.alias("untouched"),
                                  touched.alias("touched"))
            every = [F.xxhash64(F.lit("%d %d %d" % (differences, side, n)), "size", "untouched",
                                F.translate("touched", left_out, ""))
                     for n, left_out in enumerate(letter_groups(groups, differences))]
            found.append(halves.select(F.explode(F.array(*every)).alias("signature"),
                                       F.lit(longer).cast("boolean").alias("longer"), "word", "n"))
    return reduce(DataFrame.union, found)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every near pair of ``words``, in both directions."""
    rows = signatures(words)
    left, right = rows.alias("l"), rows.alias("r")
    ordered = F.when(F.col("l.longer").isNull(),
                     F.col("r.longer").isNull() & (F.col("l.word") < F.col("r.word"))
                     ).otherwise(F.col("l.longer") & ~F.col("r.longer"))
    pairs = (left.join(right, (F.col("l.signature") == F.col("r.signature")) & ordered
                       & (F.levenshtein("l.word", "r.word", 1) == 1))
             .select(F.col("l.word").alias("a"), F.col("l.n").alias("a_n"),
                     F.col("r.word").alias("b"), F.col("r.n").alias("b_n")).distinct())
    sides = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"),
                                       F.col("b_n").alias("near_n")),
                              F.struct(F.col("b").alias("word"), F.col("a").alias("near"),
                                       F.col("a_n").alias("near_n"))))
    return pairs.select(sides.alias("side")).select("side.*")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word ends.

    Every form is more frequent than its word, so the way ends. Each step doubles
    the distance gone.
    """
    gone = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while not gone.join(gone.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        further = gone.select(F.col("word").alias("root"), F.col("root").alias("further"))
        gone = stored(gone.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "spelling")
    return gone


def group_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Each of ``words`` (``word, n``, every word once) with its nearest common spelling.

    Returns ``word, n, n_near, form, form_n, root``. ``form`` is the most frequent
    near word (of equal ones the first in code-point order) if it is at least
    ``form_ratio`` times as frequent as the word, else null. ``root`` ends the way
    from form to form and is the word itself where there is none.
    """
    best = (near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))
    named = words.join(best, "word", "left")
    has_form = F.col("form_n") >= form_ratio * F.col("n")
    named = stored(named.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("form")).alias("form"),
        F.when(has_form, F.col("form_n")).alias("form_n")), "spelling")
    ends = roots(named.where("form is not null"))
    return named.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every repeated word of the documents with its common spelling.

    Null and empty texts have no words, repeated rows count again, and a missing
    id counts as an empty one. Without words the result is empty.
    """
    words = stored(word_counts(documents(spark, sf_dir)), "spelling")
    return group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
