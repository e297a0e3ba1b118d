"""Heat tiers: the class ids the popularity models predict.

The ids are not in heat order. From coldest to hottest they run
0, 4, 3, 1, 5, 2.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier id to display name: none, high, top, ordinary, low, very high.
TIER_NAMES = {
    0: "无热度",
    1: "高热度",
    2: "顶级热度",
    3: "一般热度",
    4: "低热度",
    5: "超高热度",
}

# Tier ids ordered from the coldest tier to the hottest.
COLDEST_TO_HOTTEST = (0, 4, 3, 1, 5, 2)

N_TIERS = len(TIER_NAMES)


def tier_name(tier_id: Column) -> Column:
    """Display name of a tier id; null for ids outside 0-5."""
    names = F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(v)) for k, v in sorted(TIER_NAMES.items())))
    return F.try_element_at(names, tier_id)


def tier_of_rank(rank: Column) -> Column:
    """Tier id of the n-th coldest group (0-based ``rank``)."""
    ids = F.array(*[F.lit(i) for i in COLDEST_TO_HOTTEST])
    return F.get(ids, rank)
