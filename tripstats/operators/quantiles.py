"""Exact quantiles per group from frequency tables.

Spark's exact ``percentile`` keeps each group's distinct values in one buffer; here the
values are counted per (group, value) with map-side combining, positioned with
:func:`cumulative_counts`, and the one or two values covering the wanted position are
picked by a conditional aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.operators.keys import drop_scope, with_scope
from tripstats.operators.ordering import cumulative_counts


def usable(value: str) -> F.Column:
    """Statistics skip null and NaN measures."""
    return F.col(value).isNotNull() & ~F.isnan(F.col(value))


def value_frequencies(df: DataFrame, keys: Sequence[str], value: str, count: str = "count") -> DataFrame:
    """The multiset of values per key as (keys, value, count), nulls and NaN left out."""
    return df.where(usable(value)).groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count))


def positioned_frequencies(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, count, below, total): the frequency table with sorted positions."""
    return cumulative_counts(value_frequencies(df, keys, value), keys, value, "count")


def quantile_pick(value: str, count: str, below: str, total: str, q: float, name: str) -> list:
    """Aggregates picking the values at floor and ceil of position q (total - 1);
    combine them with :func:`quantile_finish`."""
    p = (F.col(total) - 1) * float(q)
    lo, hi = F.floor(p), F.ceil(p)
    covers = lambda k: (F.col(below) <= k) & (k < F.col(below) + F.col(count)) & (F.col(count) > 0)
    return [F.max(F.when(covers(lo), F.col(value))).alias(f"__lo_{name}"),
            F.max(F.when(covers(hi), F.col(value))).alias(f"__hi_{name}")]


def quantile_finish(df: DataFrame, n: str, q: float, name: str) -> DataFrame:
    p = (F.col(n) - 1) * float(q)
    frac = p - F.floor(p)
    return df.withColumn(name, F.col(f"__lo_{name}") + frac * (F.col(f"__hi_{name}") - F.col(f"__lo_{name}"))) \
        .drop(f"__lo_{name}", f"__hi_{name}")


def interpolated_quantiles(df: DataFrame, by: Sequence[str], value: str,
                           quantiles: Mapping[str, float], n_col: str = "n") -> DataFrame:
    """Per group: n and each quantile, interpolated at position q (n - 1) of the sorted values."""
    df, keys = with_scope(df, by)
    pos = positioned_frequencies(df, keys, value)
    aggs = [F.first("total").alias(n_col)]
    for name, q in quantiles.items():
        aggs += quantile_pick(value, "count", "below", "total", q, name)
    out = pos.groupBy(*keys).agg(*aggs)
    for name, q in quantiles.items():
        out = quantile_finish(out, n_col, q, name)
    return drop_scope(out, by)


def discrete_quantiles(df: DataFrame, by: Sequence[str], value: str,
                       quantiles: Mapping[str, float], n_col: str = "n") -> DataFrame:
    """Per group: the smallest value v with at least the fraction q of values <= v."""
    df, keys = with_scope(df, by)
    pos = positioned_frequencies(df, keys, value)
    aggs = [F.first("total").alias(n_col)]
    for name, q in quantiles.items():
        reached = (F.col("below") + F.col("count")).cast("double") >= F.col("total") * float(q)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return drop_scope(pos.groupBy(*keys).agg(*aggs), by)


def group_medians(df: DataFrame, by: Sequence[str], value: str, name: str = "median") -> DataFrame:
    return interpolated_quantiles(df, by, value, {name: 0.5})
