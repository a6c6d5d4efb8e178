"""Distribution tables that stand in for charts: histograms, box summaries, 2-D grids.

Bins are equal-width over each group's own [min, max]; bin b covers
[lo + b w, lo + (b + 1) w) and the last bin also holds the maximum. A group with a single
distinct value uses [v - 0.5, v + 0.5]. Only (group, bin) counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstats.operators.keys import drop_scope, join_on, with_scope
from tripstats.operators.quantiles import interpolated_quantiles, usable, value_frequencies


def _edges(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def bin_index(x: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """Bin of x among ``bins`` equal bins of [lo, hi], consistent with edges lo + b w."""
    w = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((x - lo) / w), F.lit(0)), bins - 1)
    lower = F.when(x < lo + guess * w, guess - 1).otherwise(guess)
    upper = F.when((x >= lo + (lower + 1) * w) & (lower < bins - 1), lower + 1).otherwise(lower)
    return F.greatest(F.least(upper, bins - 1), F.lit(0)).cast("int")


def equal_width_histogram(df: DataFrame, by: Sequence[str], value: str, bins,
                          fill_empty: bool = True) -> DataFrame:
    """(by, bin, bins, edge_lo, edge_hi, count, n, mean) per group and bin.

    ``bins`` is an int or a column of the per-group stats (min ``lo``, max ``hi``, ``n``),
    which lets the bin count depend on the data.
    """
    df, keys = with_scope(df, by)
    rows = df.where(usable(value))
    stats = rows.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                                    F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    return drop_scope(_histogram_with_stats(rows, stats, keys, value, bins, fill_empty), by)


def _histogram_with_stats(rows, stats, keys, value, bins, fill_empty):
    bins_col = F.lit(int(bins)) if isinstance(bins, int) else bins
    lo, hi = _edges(F.col("lo"), F.col("hi"))
    stats = stats.withColumn("bins", bins_col.cast("int")).withColumn("__lo", lo).withColumn("__hi", hi)
    # One row a group; a join by key would gather all rows of a group in one task.
    limits = F.broadcast(stats.select(*keys, "bins", "__lo", "__hi"))
    tagged = join_on(rows.select(*keys, value), limits, keys)
    counts = tagged.groupBy(*keys, bin_index(F.col(value), F.col("__lo"), F.col("__hi"), F.col("bins")).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    if fill_empty:
        grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
        out = join_on(grid, counts, keys + ["bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    else:
        out = join_on(counts, stats, keys)
    width = (F.col("__hi") - F.col("__lo")) / F.col("bins")
    out = (out.withColumn("edge_lo", F.col("__lo") + F.col("bin") * width)
           .withColumn("edge_hi", F.when(F.col("bin") == F.col("bins") - 1, F.col("__hi"))
                       .otherwise(F.col("__lo") + (F.col("bin") + 1) * width)))
    out = out.select(*keys, F.col("bin").cast("int"), F.col("bins").cast("int"), "edge_lo", "edge_hi",
                     F.col("count").cast("long"), F.col("n").cast("long"), "mean")
    return out


def auto_bin_histogram(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Histogram whose bin width is the smaller of Sturges' and Freedman-Diaconis' rules.

    width = min(range / (log2 n + 1), 2 IQR n^(-1/3)), Sturges alone when IQR is 0;
    bins = ceil(range / width), at least 1.
    """
    df, keys = with_scope(df, by)
    rows = df.where(usable(value))
    quart = interpolated_quantiles(rows, keys, value, {"__q1": 0.25, "__q3": 0.75})
    extent = rows.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                                     F.avg(value).alias("mean"))
    stats = join_on(extent, quart, keys)
    n = F.col("n").cast("double")
    r = F.col("hi") - F.col("lo")
    sturges = r / (F.log(2.0, n) + 1.0)
    fd = 2.0 * (F.col("__q3") - F.col("__q1")) * F.pow(n, -1.0 / 3.0)
    width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(width > 0, F.greatest(F.lit(1), F.ceil(r / width))).otherwise(F.lit(1))
    stats = stats.withColumn("__bins", bins.cast("int")).drop("__q1", "__q3")
    return drop_scope(_histogram_with_stats(rows, stats, keys, value, F.col("__bins"), True), by).drop("__bins")


def box_summary(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by, n, mean, q1, median, q3, whisker_lo, whisker_hi, outliers) per group.

    Quartiles interpolate; whiskers are the most extreme values within 1.5 IQR of the
    quartiles; outliers are the values beyond them.
    """
    df, keys = with_scope(df, by)
    rows = df.where(usable(value))
    quart = interpolated_quantiles(rows, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    means = rows.groupBy(*keys).agg(F.avg(value).alias("mean"))
    freq = value_frequencies(rows, keys, value)
    fences = quart.withColumn("__iqr", F.col("q3") - F.col("q1"))
    tagged = join_on(freq, F.broadcast(fences.select(*keys, "q1", "q3", "__iqr")), keys)
    low_fence = F.col("q1") - 1.5 * F.col("__iqr")
    high_fence = F.col("q3") + 1.5 * F.col("__iqr")
    x = F.col(value)
    whiskers = tagged.groupBy(*keys).agg(
        F.min(F.when(x >= low_fence, x)).alias("whisker_lo"),
        F.max(F.when(x <= high_fence, x)).alias("whisker_hi"))
    out = join_on(join_on(quart, means, keys), whiskers, keys)
    counted = join_on(freq, F.broadcast(whiskers), keys).groupBy(*keys).agg(
        F.sum(F.when((x < F.col("whisker_lo")) | (x > F.col("whisker_hi")), F.col("count")).otherwise(0)).alias("outliers"))
    out = join_on(out, counted, keys)
    return drop_scope(out.select(*keys, F.col("n").cast("long"), "mean", "q1", "median", "q3",
                                 "whisker_lo", "whisker_hi", F.col("outliers").cast("long")), by)


def grid_counts(df: DataFrame, by: Sequence[str], x: str, y: str, bins: int = 40) -> DataFrame:
    """Counts of (x, y) on a bins-by-bins grid of equal-width cells; non-empty cells only."""
    df, keys = with_scope(df, by)
    rows = df.where(usable(x) & usable(y))
    stats = rows.groupBy(*keys).agg(F.min(x).alias("__xlo"), F.max(x).alias("__xhi"),
                                    F.min(y).alias("__ylo"), F.max(y).alias("__yhi"))
    xlo, xhi = _edges(F.col("__xlo").cast("double"), F.col("__xhi").cast("double"))
    ylo, yhi = _edges(F.col("__ylo").cast("double"), F.col("__yhi").cast("double"))
    stats = stats.select(*keys, xlo.alias("__xlo"), xhi.alias("__xhi"), ylo.alias("__ylo"), yhi.alias("__yhi"))
    nb = F.lit(bins)
    tagged = join_on(rows.select(*keys, x, y), F.broadcast(stats), keys).select(
        *keys, "__xlo", "__xhi", "__ylo", "__yhi",
        bin_index(F.col(x).cast("double"), F.col("__xlo"), F.col("__xhi"), nb).alias("x_bin"),
        bin_index(F.col(y).cast("double"), F.col("__ylo"), F.col("__yhi"), nb).alias("y_bin"))
    out = tagged.groupBy(*keys, "x_bin", "y_bin").agg(
        F.first("__xlo").alias("__xlo"), F.first("__xhi").alias("__xhi"),
        F.first("__ylo").alias("__ylo"), F.first("__yhi").alias("__yhi"),
        F.count(F.lit(1)).alias("count"))
    out = out.select(*keys, "x_bin", "y_bin",
                     (F.col("__xlo") + F.col("x_bin") * (F.col("__xhi") - F.col("__xlo")) / bins).alias("x_lo"),
                     (F.col("__ylo") + F.col("y_bin") * (F.col("__yhi") - F.col("__ylo")) / bins).alias("y_lo"),
                     F.col("count").cast("long"))
    return drop_scope(out, by)


