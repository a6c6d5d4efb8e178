"""Least squares on categories, flags and one measure, from groups of equal rows.

Rows that agree in all categories and flags form a cell. Spark sums each cell's count, measure and
label in the JVM, so what follows grows with the number of different rows and not with their
number. Tasks turn cells into normal equations, which are added up by Spark; the driver solves a
system with one unknown for each category value. Sums of separate periods can be added again, so
fits over growing periods need one pass over the rows.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstats.session import ship_by_value

ship_by_value(__name__)

#: Names of the constant term and of the label in normal equations.
CONSTANT, LABEL = "", "="
Slot = tuple[str, int | None]


@dataclass(frozen=True)
class Design:
    """The columns a fit reads: whole-number ``categories``, 0/1 ``flags``, one ``measure`` and the ``label``."""

    categories: tuple[str, ...]
    flags: tuple[str, ...]
    measure: str
    label: str


@dataclass
class CellFit:
    """A fitted model. ``categories`` holds a coefficient for every value that was fitted on.

    The largest value of a category is its baseline and has coefficient 0. ``spread`` is the sample
    standard deviation of each slot (category value, flag or measure).
    """

    intercept: float
    categories: dict[str, dict[int, float]]
    numbers: dict[str, float]
    rows: int
    spread: dict[Slot, float] = field(default_factory=dict)

    def slots(self) -> dict[Slot, float]:
        """Coefficients of all slots but the baselines and those that were 0 in every row."""
        found = {(c, v): coef for c, values in self.categories.items() for v, coef in sorted(values.items()) if v != max(values)}
        return found | {(name, None): coef for name, coef in self.numbers.items() if (name, None) in self.spread}

    def predict(self) -> Column:
        """The fitted label; values that were not fitted on count as the baseline."""
        return predicted(F.lit(self.intercept), {c: _lookup(values) for c, values in self.categories.items() if values},
                         {name: F.lit(coef) for name, coef in self.numbers.items()})

    def unseen(self) -> Column:
        """Whether a category has a value, or null, that the model was not fitted on."""
        missing = F.lit(False)
        for c, values in self.categories.items():
            missing = missing | ~F.coalesce(F.col(c).isin(*values), F.lit(False))
        return missing


def predicted(intercept: Column, categories: dict[str, Column], numbers: dict[str, Column]) -> Column:
    """The label from coefficients: a map of value to coefficient for each category, a number for each other column."""
    total = intercept
    for name, coef in numbers.items():
        total = total + F.col(name).cast("double") * coef
    for name, lookup in categories.items():
        total = total + F.coalesce(F.element_at(lookup, F.col(name).cast("int")), F.lit(0.0))
    return total


def _lookup(values: dict[int, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def normal_equations(rows: DataFrame, design: Design, by: str | None = None, weight: Column | None = None,
                     target: Column | None = None) -> DataFrame:
    """(period, row, row_value, column, column_value, total): sums of products, per value of ``by``.

    Rows with a null in a column of ``design`` take no part. ``weight`` multiplies the products of features, 1 for all rows by default; ``target`` stands in
    for the label in products of features and label.
    """
    weight, target = F.lit(1.0) if weight is None else weight, F.col(design.label) if target is None else target
    x = F.col(design.measure).cast("double")
    used = rows.select((F.lit(None) if by is None else F.col(by)).cast("string").alias("period"),
                       *[F.col(c).cast("int").alias(c) for c in design.categories], *[F.col(c).cast("int").alias(c) for c in design.flags],
                       x.alias("__x"), weight.cast("double").alias("__w"), target.cast("double").alias("__t"))
    used = used.dropna(subset=used.columns[1:])
    w, x, t = F.col("__w"), F.col("__x"), F.col("__t")
    cells = used.groupBy("period", *design.categories, *design.flags).agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * x * x).alias("wxx"), F.sum(t).alias("t"), F.sum(t * x).alias("tx"))
    schema = "period string, row string, row_value int, column string, column_value int, total double"
    sums = cells.mapInArrow(_cell_products(design), schema)
    return sums.groupBy("period", "row", "row_value", "column", "column_value").agg(F.sum("total").alias("total"))


def _cell_products(design: Design):
    def products(batches):
        for batch in batches:
            columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names if name != "period"}
            periods = batch.column("period").to_pylist()
            for period in sorted(set(periods), key=str):
                own = np.array([p == period for p in periods])
                here = {name: values[own] for name, values in columns.items()}
                slots, parts = [(CONSTANT, None)], [np.ones((own.sum(), 1))]
                for c in design.categories:
                    values = np.unique(here[c])
                    slots += [(c, int(v)) for v in values]
                    parts.append((here[c][:, None] == values).astype(float))
                for c in design.flags:
                    slots.append((c, None))
                    parts.append(here[c][:, None].astype(float))
                x = np.hstack(parts)
                size = len(slots) + 1
                sums = np.zeros((size, size + 1))
                sums[:-1, :-2] = x.T @ (here["w"][:, None] * x)
                sums[:-1, -2] = sums[-1, :-2] = x.T @ here["wx"]
                sums[-1, -2] = here["wxx"].sum()
                sums[:, -1] = [*(x.T @ here["t"]), here["tx"].sum()]
                slots.append((design.measure, None))
                i, j = np.nonzero(sums)
                named = [*slots, (LABEL, None)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([period] * len(i), pa.string()), pa.array([slots[a][0] for a in i]), pa.array([slots[a][1] for a in i], pa.int32()),
                     pa.array([named[b][0] for b in j]), pa.array([named[b][1] for b in j], pa.int32()), pa.array(sums[i, j])],
                    names=["period", "row", "row_value", "column", "column_value", "total"])

    return products


Sums = dict[tuple[Slot, Slot], float]


def collected(equations: DataFrame) -> dict[str | None, Sums]:
    """The sums of each period; their size depends on the number of category values alone."""
    found: dict[str | None, Sums] = defaultdict(lambda: defaultdict(float))
    for period, row, row_value, column, column_value, total in equations.collect():
        found[period][(row, row_value), (column, column_value)] += total
    return dict(found)


def solve(sums: Sums, design: Design, penalty: float = 0.0) -> CellFit:
    """The least-squares fit of normal equations, the shortest one where several fit equally well.

    ``penalty`` times the sum of squared coefficients, the constant's excepted, is added to what is minimised.
    """
    slots = sorted({row for row, _ in sums}, key=lambda slot: (slot[0], slot[1] or 0))
    present = {c: [v for name, v in slots if name == c] for c in design.categories}
    used = [s for s in slots if not (s[0] in present and s[1] == max(present[s[0]]))]
    constant = (CONSTANT, None)
    n = sums.get((constant, constant), 0.0)
    gram = np.array([[sums.get((a, b), 0.0) for b in used] for a in used]).reshape(len(used), len(used))
    right = np.array([sums.get((a, (LABEL, None)), 0.0) for a in used])
    square = np.diag(gram)
    kept = square > 0
    gram = gram + np.diag([0.0 if slot == constant else penalty for slot in used])
    scale = np.sqrt(np.diag(gram)[kept])
    beta = np.zeros(len(used))
    if kept.any():
        beta[kept] = np.linalg.lstsq(gram[np.ix_(kept, kept)] / np.outer(scale, scale), right[kept] / scale, rcond=None)[0] / scale
    found = dict(zip(used, beta.tolist()))
    spread = {}
    for slot, total in zip(used, square.tolist()):
        if slot != constant and total > 0:
            variance = (total - sums.get((constant, slot), 0.0)**2 / n) / (n - 1) if n > 1 else 0.0
            # What is left of a constant slot is rounding, far below its mean square.
            spread[slot] = variance**0.5 if variance > 1e-13 * total / n else 0.0
    return CellFit(found.get(constant, 0.0), {c: {v: found.get((c, v), 0.0) for v in values} for c, values in present.items()},
                   {name: found.get((name, None), 0.0) for name in (*design.flags, design.measure)}, int(round(n)), spread)


def fit_cells(rows: DataFrame, design: Design) -> CellFit:
    """Ordinary least squares of the label on all other columns of ``design`` and a constant."""
    return solve(collected(normal_equations(rows, design)).get(None, {}), design)


def fit_huber(rows: DataFrame, design: Design, limit: float = 1.0, most_passes: int = 60) -> CellFit:
    """The fit with the least sum of Huber losses: squares up to ``limit``, straight lines beyond.

    Rows beyond the limit pull with a constant force, however far off they are. Reweighted least
    squares leads near the minimum. Newton steps then reach it, as the loss is quadratic as long as
    no row crosses the limit; a step that makes the loss larger is taken back. Each pass reads ``rows``
    once, so they should be saved.
    """
    fit, last, least, careful = fit_cells(rows, design), None, float("inf"), 4
    for _ in range(most_passes):
        gap = F.col(design.label).cast("double") - fit.predict()
        loss = F.when(F.abs(gap) <= limit, gap * gap / 2).otherwise(limit * (F.abs(gap) - limit / 2))
        here = rows.agg(F.sum(loss)).first()[0] or 0.0
        if here > least * (1 + 1e-12):
            fit, careful = last, 4
            gap = F.col(design.label).cast("double") - fit.predict()
        else:
            last, least = fit, here
        if careful:
            weight = F.least(F.lit(1.0), limit / F.greatest(F.abs(gap), F.lit(1e-300)))
            target = weight * F.col(design.label)
        else:
            weight = (F.abs(gap) <= limit).cast("double")
            target = F.when(F.abs(gap) <= limit, F.col(design.label)).otherwise(limit * F.signum(gap))
        moved = solve(collected(normal_equations(rows, design, weight=weight, target=target)).get(None, {}), design)
        change = max([abs(moved.intercept - fit.intercept), *(abs(moved.numbers[c] - fit.numbers[c]) for c in fit.numbers),
                      *(abs(moved.categories[c].get(v, 0.0) - x) for c, values in fit.categories.items() for v, x in values.items())])
        if not careful and change <= 1e-9:
            return fit
        fit, careful = moved, max(0, careful - 1)
    return last


def fit_logistic(rows: DataFrame, design: Design, penalty: float = 1.0, most_passes: int = 50) -> CellFit:
    """Log odds of a 0/1 label, fitted to the least log loss plus ``penalty`` times half the sum of squared coefficients.

    Every Newton step is a weighted least-squares fit. A step that makes the sum larger is halved. Each
    pass reads ``rows`` once, so they should be saved.
    """
    label = F.col(design.label).cast("double")
    fit = last = CellFit(0.0, {}, {}, 0)
    least = float("inf")
    for _ in range(most_passes):
        odds = fit.predict()
        loss = F.greatest(odds, F.lit(0.0)) - label * odds + F.log1p(F.exp(-F.abs(odds)))
        here = (rows.agg(F.sum(loss)).first()[0] or 0.0) + penalty / 2 * sum(b * b for b in _coefficients(fit).values())
        if here > least + 1e-12 * abs(least):
            fit = _between(last, fit)
            continue
        last, least = fit, here
        chance = 1 / (1 + F.exp(-odds))
        weight = chance * (1 - chance)
        equations = normal_equations(rows, design, weight=weight, target=weight * odds + label - chance)
        fit = solve(collected(equations).get(None, {}), design, penalty)
        old, new = _coefficients(last), _coefficients(fit)
        if max([abs(fit.intercept - last.intercept), *(abs(b - old.get(slot, 0.0)) for slot, b in new.items())]) <= 1e-9:
            return fit
    return last


def _coefficients(fit: CellFit) -> dict[Slot, float]:
    return {(c, v): b for c, values in fit.categories.items() for v, b in values.items()} | {(c, None): b for c, b in fit.numbers.items()}


def _between(a: CellFit, b: CellFit) -> CellFit:
    """The model half way from ``a`` to ``b``."""
    old = _coefficients(a)
    half = lambda slot, value: (old.get(slot, 0.0) + value) / 2
    return CellFit((a.intercept + b.intercept) / 2, {c: {v: half((c, v), x) for v, x in values.items()} for c, values in b.categories.items()},
                   {c: half((c, None), x) for c, x in b.numbers.items()}, b.rows, b.spread)
