"""Positions in sorted order without funnelling a group through one task.

A window partitioned by a group puts the whole group in one task; with one pickup zone
or one pooled driver account holding a third of the rows, that task is the job. Here a
group is cut into value buckets that are a monotone function of the sort key: counts per
bucket are small, a running sum over them gives each bucket's offset, and the window runs
per (group, bucket). A large group gets many buckets and a small one a single bucket.
Measures are cut at quantiles of a sample of the group's values, as a few extreme values
would leave nearly all others in one of several equally wide buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstats.operators.keys import join_on

DEFAULT_ROWS_PER_BUCKET = 2_000_000
#: A large group's values are cut into ``2**CUT_STEPS`` buckets.
CUT_STEPS = 8
#: Sampled values for each ``rows_per_bucket`` values.
SAMPLED = 1000


def _bucket(value: Column, lo: Column, hi: Column, nb: Column) -> Column:
    """Equal-width bucket of ``value`` in [lo, hi] among ``nb``: monotone in value."""
    width = hi.cast("double") - lo.cast("double")
    raw = F.floor((value.cast("double") - lo.cast("double")) / width * nb)
    return F.when(width > 0, F.least(raw, nb - 1)).otherwise(F.lit(0)).cast("long")


def _cuts(value: str, rows_per_bucket: int) -> Column:
    """The ends of a large group's buckets, null for a small group.

    The sample is chosen by a hash of the value and its quantiles are exact, so every
    evaluation finds the same ends.
    """
    sampled = F.pmod(F.xxhash64(value), F.lit(max(1, rows_per_bucket // SAMPLED))) == 0
    shares = [i / 2**CUT_STEPS for i in range(1, 2**CUT_STEPS)]
    return F.when(F.count(F.lit(1)) > rows_per_bucket, F.percentile(F.when(sampled, F.col(value)), F.array(*map(F.lit, shares))))


def _with_cut_bucket(df: DataFrame, value: str) -> DataFrame:
    """Add ``__bucket``: how many of ``__cuts`` are not above the value, by binary search."""
    df = df.withColumn("__bucket", F.lit(0))
    for step in (2**i for i in reversed(range(CUT_STEPS))):
        passed = F.col(value) >= F.get("__cuts", F.col("__bucket") + (step - 1))
        df = df.withColumn("__bucket", F.col("__bucket") + F.when(passed, step).otherwise(0))
    return df


def cumulative_counts(freq: DataFrame, keys: Sequence[str], value: str, count="count",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, below="below",
                      total="total") -> DataFrame:
    """Add, per count column, the total count of smaller values within the key, and the
    key's total count.

    ``freq`` holds one row per (keys, value): a frequency table, so heavily repeated
    values cost one row. ``count`` may be one column name or a list; with a list,
    ``below`` and ``total`` are prefixes (``below_a``, ``total_a`` for column ``a``).
    """
    keys = list(keys)
    counts = [count] if isinstance(count, str) else list(count)
    out_below = {c: below if isinstance(count, str) else f"{below}_{c}" for c in counts}
    out_total = {c: total if isinstance(count, str) else f"{total}_{c}" for c in counts}
    stats = freq.groupBy(*keys).agg(_cuts(value, rows_per_bucket).alias("__cuts"), *[F.sum(c).alias(out_total[c]) for c in counts])
    # One row a group; a join by key would gather a group's values in one task.
    tagged = _with_cut_bucket(join_on(freq, F.broadcast(stats), keys), value).drop("__cuts")
    per_bucket = tagged.groupBy(*keys, "__bucket").agg(*[F.sum(c).alias(f"__b_{c}") for c in counts])
    w_bucket = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "__bucket", *[
        F.coalesce(F.sum(f"__b_{c}").over(w_bucket), F.lit(0)).alias(f"__o_{c}") for c in counts])
    joined = join_on(tagged, offsets, keys + ["__bucket"])
    w_in = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in counts:
        joined = joined.withColumn(out_below[c], F.col(f"__o_{c}") + F.sum(c).over(w_in) - F.col(c))
    return joined.drop("__bucket", *[f"__o_{c}" for c in counts])


def ordered_positions(df: DataFrame, by: Sequence[str], coarse: str, fine: str,
                      position: str = "position",
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """1-based position of each row within ``by`` in (coarse, fine) order.

    ``coarse`` is a low-cardinality sort key (a date); ``fine`` is numeric and must make
    the order unique (a trip id). Rows are bucketed by (coarse, fine range), so a busy day
    is numbered by many tasks.
    """
    by = list(by)
    stats = df.groupBy(*by, coarse).agg(
        F.count(F.lit(1)).alias("__n"), F.min(fine).alias("__lo"), F.max(fine).alias("__hi"))
    stats = stats.withColumn("__nb", F.greatest(F.lit(1), F.ceil(F.col("__n") / rows_per_bucket)).cast("long"))
    tagged = join_on(df, stats.drop("__n"), by + [coarse]).withColumn(
        "__bucket", _bucket(F.col(fine), F.col("__lo"), F.col("__hi"), F.col("__nb")))
    per_bucket = tagged.groupBy(*by, coarse, "__bucket").agg(F.count(F.lit(1)).alias("__bcount"))
    order = [F.col(coarse).asc_nulls_first(), F.col("__bucket")]
    w_bucket = (Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("__offset", F.coalesce(F.sum("__bcount").over(w_bucket), F.lit(0)))
    joined = join_on(tagged, offsets.drop("__bcount"), by + [coarse, "__bucket"])
    w_in = Window.partitionBy(*by, coarse, "__bucket").orderBy(fine)
    out = joined.withColumn(position, (F.col("__offset") + F.row_number().over(w_in)).cast("long"))
    return out.drop("__lo", "__hi", "__nb", "__bucket", "__offset")
