"""Column expressions for URLs and message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"^[+-]?[0-9]+\z"


def query_integer(url: Column, key: str, type_name: str = "bigint") -> Column:
    """Integer value of a URL query parameter; null when absent or not an integer."""
    text = F.try_parse_url(url, F.lit("QUERY"), F.lit(key))
    return F.when(text.rlike(INTEGER), text.try_cast(type_name))


def utf8_text(raw: Column) -> Column:
    """Bytes decoded strictly as UTF-8; null for invalid bytes or null input."""
    return F.try_validate_utf8(raw.cast("string"))
