"""Model fits written as a few distributed aggregates per Newton step.

Each step of a fit is one ``agg`` over the training rows that returns only a
gradient and a Hessian (a handful of numbers); the small p x p system is solved on
the driver.  Training data never leaves the executors and a fit costs one pass over
the data per step, typically six to ten.
"""

from __future__ import annotations

import logging
import math
import warnings
from warnings import warn
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class FitError(RuntimeError):
    """A model fit that could not converge or had no usable rows."""


class NoDataError(FitError):
    """No training rows, or (for survival) no events: there is no model to fit."""


# --------------------------------------------------------------------------- logistic

@dataclass
class LogisticModel:
    intercept: float
    coefficients: list[float]
    features: list[str]
    n_rows: int
    iterations: int

    def logit(self) -> Column:
        out = F.lit(self.intercept)
        for b, c in zip(self.coefficients, self.features):
            out = out + F.lit(b) * F.col(c)
        return out

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))


def fit_logistic(df: DataFrame, features: list[str], label: str, l2: float = 1.0, max_iter: int = 50,
                 tol: float = 1e-12) -> LogisticModel:
    """L2-penalized logistic regression with a free intercept, by Newton's method.

    Minimizes ``sum log(1 + exp(-(2y-1)(b0 + b.x))) + l2/2 |b|^2`` (``l2 = 1/C``; C = 1 is
    the usual default).  The objective is strictly convex, so the optimum is unique and
    Newton converges quadratically; each step is one aggregate of gradient and Hessian.
    """
    p = len(features) + 1
    xs: list[Column] = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    beta = np.zeros(p)
    n_rows = None
    for it in range(1, max_iter + 1):
        eta = F.lit(float(beta[0]))
        for j in range(1, p):
            eta = eta + F.lit(float(beta[j])) * xs[j]
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        wgt = mu * (F.lit(1.0) - mu)
        aggs = [F.count(F.lit(1)).alias("n")]
        aggs += [F.sum((y - mu) * xs[j]).alias(f"g{j}") for j in range(p)]
        aggs += [F.sum(wgt * xs[j] * xs[k]).alias(f"h{j}_{k}") for j in range(p) for k in range(j, p)]
        row = df.agg(*aggs).first()
        n_rows = int(row["n"])
        if n_rows == 0:
            raise FitError("no training rows")
        grad = np.array([row[f"g{j}"] for j in range(p)], dtype=float)
        hess = np.zeros((p, p))
        for j in range(p):
            for k in range(j, p):
                hess[j, k] = hess[k, j] = row[f"h{j}_{k}"]
        pen = np.full(p, l2)
        pen[0] = 0.0
        grad = grad - pen * beta
        hess = hess + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta = beta + step
        if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta))):
            return LogisticModel(float(beta[0]), [float(b) for b in beta[1:]], list(features), n_rows, it)
    warnings.warn(f"the logistic fit still moved after {max_iter} steps", RuntimeWarning, stacklevel=2)
    return LogisticModel(float(beta[0]), [float(b) for b in beta[1:]], list(features), n_rows or 0, max_iter)


# --------------------------------------------------------------------------- Cox

@dataclass
class CoxModel:
    covariates: list[str]
    coef: list[float]             # original units
    se: list[float]               # original units
    means: list[float]
    sds: list[float]
    n_rows: int
    n_events: int
    iterations: int
    warnings: list[str] = field(default_factory=list)


def _per_duration_sums(df: DataFrame, covs: list[str], beta_std: np.ndarray, means, sds,
                       duration: str, event: str) -> list:
    """One aggregate per distinct duration of r, r.x, r.x.x' over all and over event rows."""
    z = [(F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(covs, means, sds)]
    eta = F.lit(0.0)
    for b, zc in zip(beta_std, z):
        eta = eta + F.lit(float(b)) * zc
    r = F.exp(eta)
    ev = F.col(event) == 1
    p = len(covs)
    aggs = [F.sum(r).alias("a0"), F.sum(F.when(ev, r)).alias("d0"), F.count_if(ev).alias("d"),
            F.count(F.lit(1)).alias("n")]
    for j in range(p):
        aggs += [F.sum(r * z[j]).alias(f"a1_{j}"), F.sum(F.when(ev, r * z[j])).alias(f"d1_{j}"),
                 F.sum(F.when(ev, z[j])).alias(f"x_{j}")]
        for k in range(j, p):
            aggs += [F.sum(r * z[j] * z[k]).alias(f"a2_{j}_{k}"),
                     F.sum(F.when(ev, r * z[j] * z[k])).alias(f"d2_{j}_{k}")]
    return df.groupBy(duration).agg(*aggs).orderBy(duration).collect()


# Terms of a sum over tied events that are added up before the closed form takes over.
_DIRECT_TERMS = 24


def _risk_sets(rows, p: int):
    """Per-duration sums and their reverse running sums (risk sets), as NumPy arrays."""
    k = len(rows)
    A0 = np.array([r["a0"] or 0.0 for r in rows])
    A1 = np.array([[r[f"a1_{j}"] or 0.0 for j in range(p)] for r in rows]).reshape(k, p)
    A2 = np.zeros((k, p, p))
    D0 = np.array([r["d0"] or 0.0 for r in rows])
    D1 = np.array([[r[f"d1_{j}"] or 0.0 for j in range(p)] for r in rows]).reshape(k, p)
    D2 = np.zeros((k, p, p))
    X = np.array([[r[f"x_{j}"] or 0.0 for j in range(p)] for r in rows]).reshape(k, p)
    d = np.array([int(r["d"]) for r in rows])
    for i, r in enumerate(rows):
        for j in range(p):
            for m in range(j, p):
                A2[i, j, m] = A2[i, m, j] = r[f"a2_{j}_{m}"] or 0.0
                D2[i, j, m] = D2[i, m, j] = r[f"d2_{j}_{m}"] or 0.0
    S0 = np.cumsum(A0[::-1])[::-1]
    S1 = np.cumsum(A1[::-1], axis=0)[::-1]
    S2 = np.cumsum(A2[::-1], axis=0)[::-1]
    return S0, S1, S2, D0, D1, D2, X, d


def tie_sums(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of log x, 1/x and 1/x^2 over x = first + 1, ..., first + count, for each pair of values.

    The first terms are added up one by one; Euler and Maclaurin's formula gives the others,
    so the work does not depend on ``count``.
    """
    steps = np.arange(1, _DIRECT_TERMS + 1)
    x = first[:, None] + steps
    direct = steps <= count[:, None]
    logs, ones, squares = ((direct * part).sum(axis=1) for part in (np.log(x), 1 / x, 1 / x**2))

    n = np.maximum(count - _DIRECT_TERMS, 0)
    low = first + _DIRECT_TERMS
    high = low + n
    growth, inverse = np.log1p(n / low), n / (low * high)  # of the logarithm, and by how much 1/x falls

    def falls(power: int) -> np.ndarray:
        return low**-float(power) - high**-float(power)

    logs += n * np.log(high) + low * growth - n + growth / 2 - inverse / 12 + falls(3) / 360 - falls(5) / 1260
    ones += growth - inverse / 2 + falls(2) / 12 - falls(4) / 120 + falls(6) / 252
    squares += inverse - falls(2) / 2 + falls(3) / 6 - falls(5) / 30 + falls(7) / 42
    return logs, ones, squares


def _efron_terms(rows, p: int, beta_std: np.ndarray, n: int, penalizer: float):
    """Penalized Efron log-likelihood, gradient and information from per-duration sums.

    Risk-set sums are reverse running sums over the (few) distinct durations.  For the l-th
    of d tied events, l/d of their own sums are taken off the risk set's; with
    x = d * S0 / D0 - l all terms are constants plus multiples of 1/x and 1/x^2, which
    :func:`tie_sums` adds up.
    """
    S0, S1, S2, D0, D1, D2, X, d = _risk_sets(rows, p)
    lam = n * penalizer
    loglik = float((X.sum(axis=0) * beta_std).sum()) - 0.5 * lam * float((beta_std ** 2).sum())
    grad, info = X.sum(axis=0) - lam * beta_std, lam * np.eye(p)
    tied = d > 0
    S0, S1, S2, D0, D1, D2, d = (part[tied] for part in (S0, S1, S2, D0, D1, D2, d.astype(float)))
    # never negative: the events' own sum is part of the risk set's
    logs, ones, squares = tie_sums(np.maximum(d * (S0 - D0) / D0, 0.0), d)
    own, own_2 = D1 / D0[:, None], D2 / D0[:, None, None]
    rest = (d / D0)[:, None] * (S1 - S0[:, None] * own)
    rest_2 = (d / D0)[:, None, None] * (S2 - S0[:, None, None] * own_2)
    loglik -= float((logs + d * np.log(D0 / d)).sum())
    grad -= ones @ rest + d @ own
    mixed = np.einsum("i,ij,ik->jk", ones, rest, own)
    info += (np.einsum("i,ijk->jk", ones, rest_2) + np.einsum("i,ijk->jk", d, own_2) - mixed - mixed.T
             - np.einsum("i,ij,ik->jk", squares, rest, rest) - np.einsum("i,ij,ik->jk", d, own, own))
    return loglik, grad, info


def fit_cox(df: DataFrame, covariates: list[str], duration: str = "duration", event: str = "event_observed",
            penalizer: float = 0.1, max_iter: int = 50, tol: float = 1e-10, min_events: int = 20) -> CoxModel:
    """Ridge-penalized Cox proportional hazards with Efron ties, by damped Newton steps.

    Covariates are centred and scaled by their sample sd; the penalty is
    ``n * penalizer / 2 * |b|^2`` on that scale.  Coefficients and standard errors are
    returned in original units.  Raises :class:`FitError` with no rows, no events or
    no convergence.
    """
    p = len(covariates)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(event) == 1).alias("e"),
                   *[F.avg(c).alias(f"m{j}") for j, c in enumerate(covariates)],
                   *[F.stddev_samp(c).alias(f"s{j}") for j, c in enumerate(covariates)]).first()
    n, n_events = int(stats["n"]), int(stats["e"])
    if n == 0 or n_events == 0:
        raise NoDataError("no rows or no events")
    notes: list[str] = []
    if n_events < min_events:
        msg = f"only {n_events} events; the fit may be unstable"
        log.warning(msg)
        warn(msg, RuntimeWarning, stacklevel=2)
        notes.append(msg)
    means = [float(stats[f"m{j}"]) for j in range(p)]
    sds = [float(stats[f"s{j}"] or 0.0) for j in range(p)]
    if any(s <= 0 or not math.isfinite(s) for s in sds):
        raise FitError("a covariate is constant")
    beta = np.zeros(p)
    rows = _per_duration_sums(df, covariates, beta, means, sds, duration, event)
    ll, grad, info = _efron_terms(rows, p, beta, n, penalizer)
    for it in range(1, max_iter + 1):
        step = np.linalg.solve(info, grad)
        t = 1.0
        while True:
            cand = beta + t * step
            rows_c = _per_duration_sums(df, covariates, cand, means, sds, duration, event)
            ll_c, grad_c, info_c = _efron_terms(rows_c, p, cand, n, penalizer)
            # sums over many rows are exact to a share of their size only
            if ll_c >= ll - 1e-11 * max(1.0, abs(ll)) or t < 1e-4:
                break
            t *= 0.5
        converged = np.max(np.abs(cand - beta)) < tol
        beta, ll, grad, info = cand, ll_c, grad_c, info_c
        if converged:
            cov = np.linalg.inv(info)
            se_std = np.sqrt(np.diag(cov))
            return CoxModel(list(covariates), [float(b / s) for b, s in zip(beta, sds)],
                            [float(e / s) for e, s in zip(se_std, sds)], means, sds, n, n_events, it, notes)
    raise FitError("Cox fit did not converge")
