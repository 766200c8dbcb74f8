"""Gradient-boosted trees over a grid: two or three covariates, any number of rows.

Cutting each covariate at its quantiles leaves few cells.  Rows of one cell get the same
prediction, so their number and sums are all that the trees need: one aggregate reads the
data, and every tree is then grown on the cells.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlift.operators.quantiles import exact_quantiles

BINS = 32
# Cells that are brought to the driver, at most.
CELL_LIMIT = BINS**3


def cut_points(rows: DataFrame, covariates: tuple[str, ...], bins: int = BINS) -> dict[str, list[float]]:
    """Distinct values that cut each covariate into at most ``bins`` parts of about equal size."""
    rows, shares, cuts = rows.withColumn("_all", F.lit(0)), [i / bins for i in range(1, bins)], {}
    for covariate in covariates:
        found = exact_quantiles(rows, ["_all"], covariate, shares).first()
        cuts[covariate] = sorted(set(found["q"])) if found else []
    return cuts


def cell_of(cuts: dict[str, list[float]], bins: int = BINS) -> Column:
    """A row's cell; values on a cut belong to the part below it."""
    if bins ** len(cuts) > CELL_LIMIT:
        raise ValueError(f"{bins} bins of {len(cuts)} covariates make more than {CELL_LIMIT} cells")
    cell = F.lit(0)
    for covariate, points in cuts.items():
        above = F.lit(0)
        for point in points:
            above = above + (F.col(covariate) > F.lit(point)).cast("int")
        cell = cell * bins + above
    return cell


def _leaves(places: np.ndarray, weight: np.ndarray, total: np.ndarray, depth: int) -> np.ndarray:
    """The leaf of each cell in the tree that leaves the least squared error of ``total / weight``."""
    leaf = np.zeros(len(places), np.int64)
    for level in range(depth):
        for node in np.unique(leaf):
            mine = np.flatnonzero(leaf == node)
            best, chosen = 1e-12, None
            for covariate in range(places.shape[1]):
                at = places[mine, covariate]
                below, sums = np.cumsum(np.bincount(at, weight[mine])), np.cumsum(np.bincount(at, total[mine]))
                above = below[-1] - below
                fits = (below > 0) & (above > 0)
                if fits.any():
                    gain = sums[fits] ** 2 / below[fits] + (sums[-1] - sums[fits]) ** 2 / above[fits] - sums[-1] ** 2 / below[-1]
                    if gain.max() > best:
                        best, chosen = gain.max(), (covariate, np.flatnonzero(fits)[gain.argmax()])
            if chosen:
                leaf[mine[places[mine, chosen[0]] > chosen[1]]] += 1 << level
    return leaf


def _boost(places: np.ndarray, weight: np.ndarray, start: float, errors: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
           trees: int, depth: int, step: float) -> np.ndarray:
    """Add trees that follow the summed errors of each cell; a leaf's value is their total over that of the slopes."""
    found = np.full(len(places), start)
    for _ in range(trees):
        error, slope = errors(found)
        leaf = _leaves(places, weight, error, depth)
        found += step * (np.bincount(leaf, error) / np.maximum(np.bincount(leaf, slope), 1e-12))[leaf]
    return found


def boosted_mean(places: np.ndarray, weight: np.ndarray, total: np.ndarray, trees: int = 50, depth: int = 3, step: float = 0.1) -> np.ndarray:
    """Mean outcome of each cell by least squares; ``weight`` rows of a cell sum up to ``total``."""
    return _boost(places, weight, total.sum() / max(weight.sum(), 1), lambda found: (total - weight * found, weight), trees, depth, step)


def boosted_probability(places: np.ndarray, weight: np.ndarray, hits: np.ndarray, trees: int = 50, depth: int = 3, step: float = 0.1) -> np.ndarray:
    """Probability of a hit in each cell by logistic loss; ``hits`` of a cell's ``weight`` rows are one."""

    def chance(odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def errors(odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = chance(odds)
        return hits - weight * p, weight * p * (1 - p)

    share = np.clip(hits.sum() / max(weight.sum(), 1), 1e-9, 1 - 1e-9)
    return chance(_boost(places, weight, float(np.log(share / (1 - share))), errors, trees, depth, step))
