"""Tokenizer for room titles, as Spark column expressions.

A title is split into tagged tokens in order of position:

* a maximal run of Han characters gives its overlapping two-character
  bigrams, tagged ``n`` (a one-character run gives that character);
* a maximal run of other letters and digits is one token, tagged ``x``;
* every other character that is not white space (punctuation, symbols,
  emoji) is its own token, tagged ``w``.

White space (the Unicode White_Space set) only separates. Case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN_RUN = r"\p{IsHan}+"
WORD_RUN = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"
OTHER_CHAR = r"[^\p{L}\p{N}\p{IsWhite_Space}]"
TOKEN = "|".join((HAN_RUN, WORD_RUN, OTHER_CHAR))

ITEM_TYPE = "array<struct<item:string,pos:string>>"

# Unicode White_Space characters, trimmed when names are compared loosely.
UNICODE_WHITE_SPACE = (
    r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def trimmed_name(name: Column) -> Column:
    """A category name without the Unicode white space around it."""
    return F.regexp_replace(
        name, r"^[%s]+|[%s]+\z" % (UNICODE_WHITE_SPACE, UNICODE_WHITE_SPACE), "")


def canonical_name(name: Column) -> Column:
    """A category name trimmed of Unicode white space and lower-cased letter by letter.

    ``lower`` looks at the neighbours of a capital sigma and turns a dotted
    capital I into two characters, so these two letters are replaced first.
    """
    return F.lower(F.translate(trimmed_name(name), "\u03a3\u0130", "\u03c3i"))


def tagged_tokens(text: Column) -> Column:
    """``array<struct<item, pos>>`` of the tokens of ``text``."""
    runs = F.regexp_extract_all(text, F.lit(TOKEN), 0)

    def expand(run: Column) -> Column:
        bigrams = F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(run) - 1, F.lit(1))),
            lambda i: F.struct(F.substring(run, i, F.lit(2)).alias("item"), F.lit("n").alias("pos")),
        )
        single = F.array(F.struct(
            run.alias("item"),
            F.when(run.rlike(r"^[\p{L}\p{N}]"), F.lit("x")).otherwise(F.lit("w")).alias("pos"),
        ))
        return F.when(run.rlike(r"^\p{IsHan}"), bigrams).otherwise(single)

    return F.coalesce(F.flatten(F.transform(runs, expand)), F.array().cast(ITEM_TYPE))


def words(items: Column) -> Column:
    """Token texts of ``items`` without the punctuation tokens, in order."""
    return F.transform(F.filter(items, lambda t: t["pos"] != "w"), lambda t: t["item"])
