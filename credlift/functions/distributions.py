"""Distribution functions as JVM column expressions, plus a vectorized power kernel.

Spark has no normal or Student-t distribution functions, but commons-math3 ships with
Spark, and ``reflect`` calls its static special functions per row without leaving the
JVM.  They are applied to aggregated rows (a handful per group), never to fact rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_SQRT2 = math.sqrt(2.0)


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    guard = args[0].isNotNull()
    for a in args[1:]:
        guard = guard & a.isNotNull()
    call = F.call_function("reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args])
    return F.when(guard, call.cast("double"))


def erfc(x: Column) -> Column:
    """Complementary error function (commons-math3, via reflect)."""
    return _reflect_double(_ERF, "erfc", x)


def norm_cdf(z: Column) -> Column:
    """Standard normal distribution function."""
    return F.lit(0.5) * erfc(-z / F.lit(_SQRT2))


def norm_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return erfc(F.abs(z) / F.lit(_SQRT2))


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile function."""
    return F.lit(_SQRT2) * _reflect_double(_ERF, "erfInv", F.lit(2.0) * p - F.lit(1.0))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student-t tail P(|T| >= |t|) with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return _reflect_double(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5))


def z_value(p: float) -> float:
    """Standard normal quantile as a Python float, for literals."""
    return NormalDist().inv_cdf(p)


# ---------------------------------------------------------------------------
# Noncentral t by quadrature over the chi distribution of the studentizing factor.
# T' = (Z + ncp) / S with S = sqrt(V / df), V ~ chi-square(df).  Conditioning on S:
#   P(T' > c) = E[ 1 - Phi(c * S - ncp) ],   P(T <= c) = E[ Phi(c * S) ].
# ---------------------------------------------------------------------------

_NODES = 4001


def _chi_grid(df: float) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and normalized trapezoid weights for S = sqrt(chi2(df)/df)."""
    from math import lgamma

    sd = 1.0 / math.sqrt(2.0 * df)
    lo = max(1e-12, 1.0 - 14.0 * sd - 3.0 / df)
    hi = 1.0 + 14.0 * sd + 3.0 / math.sqrt(df)
    if df < 30:
        lo, hi = 1e-9, 1.0 + 40.0 / math.sqrt(df) + 10.0
    s = np.linspace(lo, hi, _NODES)
    # density of S: f(s) = 2 (df/2)^(df/2) s^(df-1) exp(-df s^2 / 2) / Gamma(df/2)
    logf = (math.log(2.0) + (df / 2.0) * math.log(df / 2.0) - lgamma(df / 2.0)
            + (df - 1.0) * np.log(s) - df * s * s / 2.0)
    w = np.exp(logf - logf.max())
    w[0] *= 0.5
    w[-1] *= 0.5
    return s, w / w.sum()


def _phi(x: np.ndarray) -> np.ndarray:
    from math import erfc as _erfc

    return 0.5 * np.vectorize(_erfc)(-x / _SQRT2)


def t_cdf(c: float, df: float) -> float:
    """Central t distribution function by quadrature over the chi distribution."""
    s, w = _chi_grid(df)
    return float(np.dot(w, _phi(c * s)))


_T_PPF_CACHE: dict[tuple[float, float], float] = {}


def t_ppf(p: float, df: float) -> float:
    """Central t quantile: Newton steps on :func:`t_cdf` from the normal quantile (memoized)."""
    key = (p, df)
    if key not in _T_PPF_CACHE:
        _T_PPF_CACHE[key] = _t_ppf(p, df)
    return _T_PPF_CACHE[key]


def _t_ppf(p: float, df: float) -> float:
    from math import lgamma

    log_norm = lgamma((df + 1.0) / 2.0) - lgamma(df / 2.0) - 0.5 * math.log(df * math.pi)
    x = NormalDist().inv_cdf(p)
    for _ in range(50):
        pdf = math.exp(log_norm - (df + 1.0) / 2.0 * math.log1p(x * x / df))
        step = (t_cdf(x, df) - p) / pdf
        x -= step
        if abs(step) < 1e-13 * max(1.0, abs(x)):
            break
    return x


def noncentral_t_sf(c: float, df: float, ncp: float) -> float:
    """Upper tail of the noncentral t by quadrature over the chi distribution."""
    s, w = _chi_grid(df)
    return float(np.dot(w, 1.0 - _phi(c * s - ncp)))


def upper_tail_power(d: float, n: float, alpha: float) -> float:
    """Power of the two-sample t test, upper tail only: P(T'(2n-2, d*sqrt(n/2)) > t(1-alpha/2))."""
    if d is None or n is None or alpha is None or not math.isfinite(d):
        return float("nan")
    df = 2.0 * n - 2.0
    crit = t_ppf(1.0 - alpha / 2.0, df)
    return noncentral_t_sf(crit, df, d * math.sqrt(n / 2.0))


@F.pandas_udf(DoubleType())
def power_udf(d: pd.Series, n: pd.Series, alpha: pd.Series) -> pd.Series:
    """Vectorized wrapper of :func:`upper_tail_power` over aggregated (d, n, alpha) rows."""
    out = [upper_tail_power(float(a), float(b), float(c)) if pd.notna(a) else None
           for a, b, c in zip(d, n, alpha)]
    return pd.Series(out, dtype="float64")
