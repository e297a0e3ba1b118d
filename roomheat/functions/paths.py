"""Column expressions that read the crawler's file layout.

The crawler writes one file per hourly round, either as a tree
``<root>/<YYYY-MM-DD>/<HH>.txt`` or flat as ``<root>/<YYYY-MM-DD>_<HH>.txt``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURLY_FILE = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})[/_]([0-9]{2})\.txt\z"
TREE_FILE = r"^(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})\.txt\z"


def _valid_stamp(day_text: Column, hour_text: Column) -> tuple[Column, Column]:
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    hour = F.when(hour_text != "", hour_text.try_cast("int"))
    ok = day.isNotNull() & hour.between(0, 23)
    return F.when(ok, day), F.when(ok, hour)


def file_day_hour(file_path: Column) -> tuple[Column, Column]:
    """Day and hour of the round a file was written for, from its path.

    Both layouts are recognised; any other path, or an impossible date or
    hour, gives nulls for both.
    """
    return _valid_stamp(F.regexp_extract(file_path, HOURLY_FILE, 1),
                        F.regexp_extract(file_path, HOURLY_FILE, 2))


def crawler_node(file_path: Column) -> Column:
    """The folder of the crawler node that wrote an hourly file, for either layout."""
    return F.regexp_replace(
        file_path, r"(/flat)?/[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}\.txt\z"
                   r"|/[0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2}\.txt\z", "")


def tree_root_day(file_path: Column) -> tuple[Column, Column]:
    """Root folder and day of a file in the hourly tree layout.

    Flat-layout files and unrecognised paths give nulls.
    """
    day, _ = _valid_stamp(F.regexp_extract(file_path, TREE_FILE, 2),
                          F.regexp_extract(file_path, TREE_FILE, 3))
    root = F.when(day.isNotNull(), F.regexp_extract(file_path, TREE_FILE, 1))
    return root, day
