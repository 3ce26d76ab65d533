"""Text spans as arrays of ``struct<start, rank, end, ...>``: a kind's rank is its place in a list of kinds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_of(spans: str, rank: int) -> Column:
    """How many spans have the kind of ``rank``."""
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("bigint")


def listed(spans: str | Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    one = lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(spans), one), ",")
