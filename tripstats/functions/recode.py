"""Scalar recodes of trip columns, all as JVM-side column expressions.

The analysis reads gender and shift strictly: only the exact text ``M`` is male and
only the exact text ``Day`` is a day shift. Anything else, null included, counts as
female or night. This mirrors how the exported data is analysed downstream and is
kept on purpose, so that dirty variants (``Male``, `` M``, ``day``) are not silently
reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MALE_CODE = "M"
DAY_CODE = "Day"
SEGMENTS = ["Overall", "Male Day", "Male Night", "Female Day", "Female Night"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_male(gender="gender", male_code: str = MALE_CODE) -> Column:
    """1 when gender is exactly the male code, else 0 (null included)."""
    return F.when(col_(gender) == F.lit(male_code), 1).otherwise(0).cast("int")


def is_day(shift="pickup_time", day_code: str = DAY_CODE) -> Column:
    """1 when the shift is exactly the day code, else 0 (null included)."""
    return F.when(col_(shift) == F.lit(day_code), 1).otherwise(0).cast("int")


def round_half_even(c) -> Column:
    """Nearest whole number as int, halves to the even neighbour; null stays null.

    ``bround`` keeps 2.5 -> 2 and 3.5 -> 4, where ``round`` would give 3 and 4.
    Values too large for an int give null instead of an error.
    """
    return F.bround(col_(c), 0).try_cast("int")


def day_name(date="trip_date") -> Column:
    """Full English weekday name ('Monday'); null for a null date."""
    return F.date_format(col_(date), "EEEE")


def day_number(date="trip_date") -> Column:
    """Weekday number, 1 for Sunday through 7 for Saturday; null for a null date."""
    return F.dayofweek(col_(date)).cast("int")


def is_weekend(date="trip_date") -> Column:
    """1 on Saturday or Sunday, else 0; a null date gives 0."""
    return F.when(F.dayofweek(col_(date)).isin(1, 7), 1).otherwise(0).cast("int")


def weekend_side(date="trip_date") -> Column:
    """'weekend' or 'weekday'; null when the date is null, so the trip is in neither."""
    dow = F.dayofweek(col_(date))
    return F.when(dow.isin(1, 7), "weekend").when(dow.isNotNull(), "weekday")


def fare(total="total_amount", tip="tip") -> Column:
    """The fare: total amount minus tip."""
    return col_(total) - col_(tip)


def tip_ratio(tip="tip", total="total_amount") -> Column:
    """Tip as a fraction of the total; null when either is null or the total is 0."""
    return F.try_divide(col_(tip), F.when(col_(total) != 0, col_(total)))


def segment_name(male: Column, day: Column) -> Column:
    """One of the four gender-by-shift segment names."""
    return F.concat(F.when(male == 1, "Male").otherwise("Female"), F.lit(" "),
                    F.when(day == 1, "Day").otherwise("Night"))
