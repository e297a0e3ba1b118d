"""Counts over whole texts, made with SQL functions only.

Words are runs of characters other than blanks and the ASCII controls tab to
carriage return. A null text counts like an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
NGRAM = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where ``body`` uses it in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_BREAK), "")


def count_matches(text: Column, pattern: str) -> Column:
    """Characters that lie in matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def repeat_words(words: Column) -> Column:
    """Words in windows of three that occur twice or more, each word counted once.

    Windows are sorted as 64-bit numbers, a hash above and the position below,
    so equal windows become neighbours; the words themselves then confirm it.
    """
    def windows(words: Column, mask: Column) -> Column:
        return F.sort_array(F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - NGRAM + 1, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
            .bitwiseAND(mask).bitwiseOR(i.cast("long"))))

    def repeated(words: Column, mask: Column, ordered: Column) -> Column:
        low = F.bitwise_not(mask)

        def same(x: Column, y: Column) -> Column:
            p, q = (v.bitwiseAND(low).cast("int") for v in (x, y))
            equal = x.bitwiseAND(mask) == y.bitwiseAND(mask)
            for n in range(NGRAM):
                equal = equal & (F.get(words, p + n) == F.get(words, q + n))
            return equal

        found = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1))
                         | same(x, F.get(ordered, i + 1)))
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.least(
            F.coalesce(F.get(starts, i + 1) - x, F.lit(NGRAM)), F.lit(NGRAM)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    return let(words, lambda w: let(mask_for(w), lambda m: let(
        windows(w, m), lambda s: let(repeated(w, m, s), covered))))


def mask_for(words: Column) -> Column:
    """Ones above the bits that hold a position in ``words``."""
    return -F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words) + F.lit(2.0)))).cast("long")


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts of its ``text``, all long.

    ``n_words``; ``word_chars``, code points in words; ``n_lines`` with a word;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier
    one; ``n_repeat_words``; ``n_upper`` upper-case letters; ``n_marks``,
    sentence and other punctuation marks.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(F.struct(*keep).alias("kept"), text.alias("text"), words_of(text).alias("words"), F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_lines": F.size("lines"),
        "n_symbols": count_matches(F.col("text"), SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeat_words(F.col("words")),
        "n_upper": count_matches(F.col("text"), r"\p{Lu}+"),
        "n_marks": count_matches(F.col("text"), r"[!?.,;:]+"),
    }
    return split.select("kept.*", *(c.cast("long").alias(name) for name, c in counts.items()))
