"""Column expressions for the crawler's ``&``-delimited text lines.

A snapshot line is ``day&HH&category&page&title&room_id&nick&heat``; an upload
line drops the page (``day&HH&category&title&room_id&nick&heat``). Fields are
never escaped, so a title holding ``&`` changes the field count and the line is
rejected rather than guessed at.

Everything here is a plain ``Column`` built from Spark built-ins, so parsing
stays inside whole-stage code generation and works the same on a batch table,
a text-file scan or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, the set trimmed around a heat value.
WHITE_SPACE = r"[ \t\n\x0B\f\r]"

# Anchors use \z, not $: Java's $ also matches before a final line break.
DIGITS = r"^[0-9]+\z"
SIGNED_INTEGER = r"^" + WHITE_SPACE + r"*([+-]?[0-9]+)" + WHITE_SPACE + r"*\z"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SNAPSHOT_FIELDS = 8
UPLOAD_FIELDS = 7

SNAPSHOT_COLUMNS = (
    "day", "hour", "game_name", "page", "room_name", "room_id", "nick", "room_hot",
)


def strip_one_cr(value: Column) -> Column:
    """Remove a single trailing carriage return (files written on Windows)."""
    return F.regexp_replace(value, r"\r\z", "")


def split_fields(value: Column) -> Column:
    """Split a line on every ``&``, keeping empty trailing fields."""
    return F.split(strip_one_cr(value), "&", -1)


def rejoin_title(fields: Column) -> Column:
    """The fields of a snapshot line whose title holds ``&``, with the title whole again.

    Only titles are free text with separators in them, so the first four and the last
    three fields are what they seem and all others belong to the title.
    """
    n = F.size(fields)
    title = F.array(F.array_join(F.slice(fields, F.lit(5), n - 7), "&"))
    return F.when(n > SNAPSHOT_FIELDS, F.concat(F.slice(fields, 1, 4), title, F.slice(fields, -3, 3))) \
        .otherwise(fields)


def digits_as(field: Column, type_name: str) -> Column:
    """A field of plain decimal digits cast to ``type_name``; null otherwise."""
    return F.when(field.rlike(DIGITS), field.try_cast(type_name))


def signed_integer(field: Column) -> Column:
    """An optionally signed integer, trimmed of white space; null otherwise."""
    digits = F.regexp_extract(field, SIGNED_INTEGER, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def iso_day(field: Column) -> Column:
    """A ``YYYY-MM-DD`` field as a date; null when malformed or not a real date."""
    return F.when(field.rlike(ISO_DAY), F.try_to_date(field, "yyyy-MM-dd"))


def hour_of_day(field: Column) -> Column:
    """A field of digits whose value is 0-23, as an int; null otherwise."""
    value = digits_as(field, "int")
    return F.when(value.between(0, 23), value)


def snapshot_fields(fields: Column) -> dict[str, Column]:
    """Typed snapshot columns from the split fields of an eight-field line.

    Text fields are taken exactly as written: no trimming, case folding or
    Unicode normalisation, and the literal ``None`` stays a string.
    """
    return {
        "day": iso_day(F.get(fields, 0)),
        "hour": hour_of_day(F.get(fields, 1)),
        "game_name": F.get(fields, 2),
        "page": digits_as(F.get(fields, 3), "int"),
        "room_name": F.get(fields, 4),
        "room_id": digits_as(F.get(fields, 5), "bigint"),
        "nick": F.get(fields, 6),
        "room_hot": signed_integer(F.get(fields, 7)),
    }


def snapshot_reject_reason(fields: Column, parsed: dict[str, Column],
                           n_fields: int = SNAPSHOT_FIELDS) -> Column:
    """Why a line is not a well-formed snapshot, or null when it is.

    Checks run in field order, so each rejected line gets exactly one reason.
    """
    return (
        F.when(F.size(fields) != n_fields, F.lit("wrong_field_count"))
        .when(parsed["day"].isNull(), F.lit("bad_day"))
        .when(parsed["hour"].isNull(), F.lit("bad_hour"))
        .when(parsed["page"].isNull(), F.lit("bad_page"))
        .when(parsed["room_id"].isNull(), F.lit("bad_room_id"))
        .when(parsed["room_hot"].isNull(), F.lit("bad_heat"))
    )


def encode_snapshot_line(day: Column, hour: Column, game_name: Column, page: Column,
                         room_name: Column, room_id: Column, nick: Column,
                         room_hot: Column) -> Column:
    """Join snapshot columns back into the crawler's eight-field line.

    ``concat_ws`` skips nulls, which would shift fields, so each null becomes
    an empty field instead.
    """
    parts = [
        F.date_format(day, "yyyy-MM-dd"),
        F.lpad(hour.cast("string"), 2, "0"),
        game_name,
        page.cast("string"),
        room_name,
        room_id.cast("string"),
        nick,
        room_hot.cast("string"),
    ]
    return F.concat_ws("&", *[F.coalesce(p, F.lit("")) for p in parts])
