"""Per-arm sample size of a two-sided, equal-arm, two-sample t-test.

For effect size d the job needs the real n at which P(|T| > t) = power,
where T is noncentral t with 2n - 2 degrees of freedom and noncentrality
d * sqrt(n / 2), and t is the central t quantile at 1 - alpha / 2.

Both probabilities are expectations over s = sqrt(V / nu), V chi-square with
nu degrees of freedom: P(T > c) = E[Phi(delta - c * s)]. They are taken by
Gauss-Legendre quadrature over the bulk of the chi density, the t quantile
by Newton steps and n by bisection, which is exact to far below the rounding
of n. The helper runs inside an Arrow-batched pandas UDF, one call per
segment row, so Spark distributes it over any number of segments.
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Ship this module's functions with the UDF itself, so executors need no
# installed copy of the package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)
_SQRT2 = math.sqrt(2.0)


def _phi_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.array([math.erfc(-v / _SQRT2) for v in np.ravel(x)]).reshape(np.shape(x))


def _phi_pdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


def _chi_quadrature(nu: float) -> tuple[np.ndarray, np.ndarray]:
    """Nodes s and weights w with sum(w * f(s)) ~ E[f(sqrt(V / nu))], V ~ chi2(nu)."""
    spread = 14.0 / math.sqrt(2.0 * nu)
    lo = max(0.0, 1.0 - spread)
    hi = 1.0 + spread + (4.0 if nu < 30 else 0.0)
    s = 0.5 * (hi - lo) * _NODES + 0.5 * (hi + lo)
    half = nu / 2.0
    log_density = (
        math.log(2.0) + half * math.log(half) - math.lgamma(half)
        + (nu - 1.0) * np.log(s) - half * s * s
    )
    w = 0.5 * (hi - lo) * _WEIGHTS * np.exp(log_density)
    return s, w / w.sum()


def _central_t_quantile(upper_tail: float, s: np.ndarray, w: np.ndarray) -> float:
    """c with P(T > c) = upper_tail for central T, by Newton steps."""
    c = _normal_upper(upper_tail)
    for _ in range(60):
        tail = float(np.sum(w * _phi_cdf(-c * s)))
        slope = -float(np.sum(w * s * _phi_pdf(c * s)))
        step = (tail - upper_tail) / slope
        c -= step
        if abs(step) < 1e-13:
            break
    return c


def _normal_upper(p: float) -> float:
    return NormalDist().inv_cdf(1.0 - p)


def t_test_power(n: float, d: float, alpha: float) -> float:
    """Power of the two-sided two-sample t-test with n rows per arm."""
    nu = 2.0 * n - 2.0
    s, w = _chi_quadrature(nu)
    c = _central_t_quantile(alpha / 2.0, s, w)
    delta = d * math.sqrt(n / 2.0)
    return float(np.sum(w * (_phi_cdf(delta - c * s) + _phi_cdf(-delta - c * s))))


def exact_sample_size(d: float, power: float = 0.8, alpha: float = 0.05) -> float:
    """Real n per arm at which the test reaches the power; NaN for d of 0 or NaN.

    A root below 1.5, where the test has less than one degree of freedom,
    is given as the 1 it rounds to.
    """
    if d is None or not math.isfinite(d) or d == 0.0:
        return float("nan")
    d = abs(d)
    z_a = _normal_upper(alpha / 2.0)
    z_b = _normal_upper(1.0 - power)
    guess = 2.0 * ((z_a + z_b) / d) ** 2
    lo, hi = 1.5, max(4.0, 2.0 * guess + 8.0)
    if t_test_power(lo, d, alpha) >= power:
        return 1.0
    while t_test_power(hi, d, alpha) < power:
        lo, hi = hi, hi * 2.0
    for _ in range(80):
        mid = 0.5 * (lo + hi)
        if t_test_power(mid, d, alpha) < power:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-7 * max(1.0, lo):
            break
    return 0.5 * (lo + hi)


def exact_sample_size_col(effect_size: Column, power: float, alpha: float) -> Column:
    """Column of the real per-arm n; null where the effect size is null or 0."""

    @pandas_udf("double")
    def solve(d: pd.Series) -> pd.Series:
        return d.map(
            lambda x: None if pd.isna(x) or x == 0 else exact_sample_size(float(x), power, alpha)
        ).astype("float64")

    return F.when(effect_size.isNotNull() & (effect_size != 0), solve(effect_size))


def sample_size_col(effect_size: Column, power: float = 0.8, alpha: float = 0.05) -> Column:
    """Per-arm n rounded half to even, as a long; null for a null or zero effect."""
    return F.bround(exact_sample_size_col(effect_size, power, alpha), 0).cast("bigint")
