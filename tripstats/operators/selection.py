"""Find the row at a position of a sorted order without sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024


def first_rows(df: DataFrame, coarse: str, fine: str, position: int) -> Column:
    """A condition that the first ``position`` rows in (coarse, fine) order meet.

    ``coarse`` has few values (a date; nulls come first), ``fine`` whole numbers that make the order
    unique. Counts per coarse value show where the cut lies; there, counts of ever narrower ranges of
    ``fine`` lead to the very row. Only counts reach the driver. Each step reads ``df``, so it should be saved.
    """
    counts = {row[0]: row[1] for row in df.groupBy(coarse).count().collect()}
    if position <= 0:
        return F.lit(False)
    if position >= sum(counts.values()):
        return F.lit(True)
    for value in sorted(counts, key=lambda v: (v is not None, v)):
        if position <= counts[value]:
            break
        position -= counts[value]
    here = F.col(coarse).eqNullSafe(F.lit(value))
    last = _at(df.where(here), fine, position)
    earlier = F.lit(False) if value is None else F.col(coarse).isNull() | (F.col(coarse) < F.lit(value))
    return F.coalesce(earlier | (here & (F.col(fine) <= last)), F.lit(False))


def _at(df: DataFrame, fine: str, position: int) -> int:
    """The value of ``fine`` at ``position``."""
    low, high = df.agg(F.min(fine), F.max(fine)).first()
    while low < high:
        width = (high - low) // BUCKETS + 1
        bucket = F.floor((F.col(fine) - low) / width).cast("long")
        for number, count in sorted(df.where(F.col(fine).between(low, high)).groupBy(bucket).count().collect()):
            if position <= count:
                break
            position -= count
        low, high = low + number * width, min(high, low + (number + 1) * width - 1)
    return low
