"""Helpers for grouping keys: an empty key list, and null-safe joins on keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCOPE = "__scope"


def with_scope(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Guarantee at least one key column: with no keys, everything is one scope."""
    by = list(by)
    if by:
        return df, by
    return df.withColumn(SCOPE, F.lit(0)), [SCOPE]


def drop_scope(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Undo :func:`with_scope`: drop the scope column only if ``by`` had no keys."""
    return df.drop(SCOPE) if not list(by) and SCOPE in df.columns else df


def aggregate(df: DataFrame, keys: Sequence[str], *columns) -> DataFrame:
    """Aggregate per key; if everything is one scope, there is one row even without input."""
    if list(keys) == [SCOPE]:
        return df.agg(*columns).withColumn(SCOPE, F.lit(0))
    return df.groupBy(*keys).agg(*columns)


def one_row_broadcast(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Broadcast per-key ``totals`` if everything is one scope, as they are a single row then.

    The optimizer drops a join condition on the constant scope; without the broadcast a
    large table would be joined to that row by a Cartesian product.
    """
    return F.broadcast(totals) if list(keys) == [SCOPE] else totals


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (``<=>``).

    Statistics keep a null group as a group of its own, so every join of per-group
    results back onto rows must be null-safe.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def rank_column(partition: Sequence[str], order: Sequence) -> F.Column:
    """1-based ``row_number`` within ``partition`` in ``order`` (which must end in a unique key)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w).cast("int")


def merge_results(frames: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Put side by side the columns of results that share the keys ``by``.

    Each input holds distinct non-key columns and at most one row per key (one row in all
    when ``by`` is empty). The inputs are stacked with nulls in the columns they lack and
    collapsed per key, which is an outer join of small results without a join.
    """
    by = list(by)
    fields = {}
    for frame in frames:
        for f in frame.schema.fields:
            if f.name not in by:
                fields.setdefault(f.name, f.dataType)
    key_types = {f.name: f.dataType for f in frames[0].schema.fields if f.name in by}
    aligned = []
    for frame in frames:
        aligned.append(frame.select(*[F.col(k).cast(t) for k, t in key_types.items()],
                                    *[(F.col(c) if c in frame.columns else F.lit(None)).cast(t).alias(c)
                                      for c, t in fields.items()]))
    stacked = aligned[0]
    for frame in aligned[1:]:
        stacked = stacked.unionByName(frame)
    aggs = [F.first(c, ignorenulls=True).alias(c) for c in fields]
    return stacked.groupBy(*by).agg(*aggs) if by else stacked.agg(*aggs)
