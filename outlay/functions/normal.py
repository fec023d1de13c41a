"""Standard normal quantiles for the experiment's decision boundaries.

Boundaries depend only on alpha, the number of looks and the look index,
never on data, so they are computed once on the driver and enter plans as
literals.
"""

from __future__ import annotations

import math
from statistics import NormalDist

_STANDARD_NORMAL = NormalDist()


def normal_quantile(p: float) -> float:
    if not 0.0 < p < 1.0:
        raise ValueError(f"probability {p} is outside (0, 1)")
    return _STANDARD_NORMAL.inv_cdf(p)


def _check_alpha(alpha: float) -> None:
    if not 0.0 < alpha < 1.0:
        raise ValueError(f"alpha {alpha} is outside (0, 1)")


def _check_looks(n_looks: int) -> None:
    if int(n_looks) != n_looks or n_looks < 1:
        raise ValueError(f"n_looks must be a positive integer, got {n_looks}")


def pocock_z(alpha: float, n_looks: int) -> list[float]:
    """Constant boundary from the per-look alpha a = 1 - (1 - alpha)^(1/K).

    This is a Sidak split of alpha over K disjoint looks (2.568763 for five
    looks at 0.05), stricter than Pocock's own constant.
    """
    _check_alpha(alpha)
    _check_looks(n_looks)
    per_look = 1.0 - (1.0 - alpha) ** (1.0 / n_looks)
    z = normal_quantile(1.0 - per_look / 2.0)
    return [z] * n_looks


def obrien_fleming_z(alpha: float, n_looks: int) -> list[float]:
    """Boundary Phi^-1(1 - (alpha/2) / sqrt(i/K)) for looks i = 1..K.

    The tail probability, not the z value, is divided by the square root of
    the information fraction, so the boundary rises from about 1.59 to 1.96
    over five looks. With five disjoint looks and no true effect some bound
    is crossed far more often than alpha; use it knowing that.
    """
    _check_alpha(alpha)
    _check_looks(n_looks)
    return [
        normal_quantile(1.0 - (alpha / 2.0) / math.sqrt(i / n_looks))
        for i in range(1, n_looks + 1)
    ]


BOUNDARY_METHODS = {"pocock": pocock_z, "obrien_fleming": obrien_fleming_z}


def boundaries(method: str, alpha: float, n_looks: int) -> list[float]:
    """Efficacy boundary per look for a method name, compared ignoring case."""
    key = method.lower() if isinstance(method, str) else method
    if key not in BOUNDARY_METHODS:
        raise ValueError(f"Unknown method: {method}")
    return BOUNDARY_METHODS[key](alpha, n_looks)
