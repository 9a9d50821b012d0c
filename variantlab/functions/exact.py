"""Exact null distribution of the Mann-Whitney U statistic.

Used only for small tie-free samples (the smaller side has at most 8
values), on one summary row per pair of variants.
"""

from __future__ import annotations

import sys
from collections import Counter
from itertools import accumulate
from math import ceil, comb, lcm

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


_known_periods: dict[int, tuple[int, list[int]]] = {}


def _period_counts(m: int) -> tuple[int, list[int]]:
    """The period d = lcm(1..m) and the coefficients c_j for which
    1 / ((1 - q) (1 - q) (1 - q^2) ... (1 - q^m)) = sum c_j q^j / (1 - q^d)^(m + 1)."""
    if m in _known_periods:
        return _known_periods[m]
    d = lcm(*range(1, m + 1))
    c = [1]
    for i in (1, *range(1, m + 1)):
        c = c + [0] * (d - i)
        longer = [x - (c[k - d] if k >= d else 0) for k, x in enumerate(c)]
        for r in range(i):
            longer[r::i] = list(accumulate(longer[r::i]))
        c = longer
    _known_periods[m] = d, c
    return d, c


def _small_partitions(m: int, limit: int) -> int:
    """How many partitions into parts of at most m have a sum up to ``limit``."""
    d, c = _period_counts(m)
    return sum(c[j] * comb((limit - j) // d + m, m) for j in range(limit % d, min(limit + 1, len(c)), d))


def arrangements_up_to(m: int, n: int, u: int) -> int:
    """Number of arrangements of samples of m and n values with a statistic of
    at most ``u``.

    The counts are the coefficients of the Gaussian binomial
    prod_{i=1..m} (1 - q^(n+i)) / (1 - q^i).  Its numerator has 2^m terms, and
    each adds a count of partitions that has a closed form, so that neither
    time nor memory grows with the larger sample.
    """
    m, n = min(m, n), max(m, n)
    terms = Counter({0: 1})
    for i in range(1, m + 1):
        for shift, sign in list(terms.items()):
            if shift + n + i <= u:
                terms[shift + n + i] -= sign
    return sum(sign * _small_partitions(m, u - shift) for shift, sign in terms.items()) if u >= 0 else 0


def u_upper_tail(m: int, n: int, u: float) -> float:
    """P(U >= u) under the null hypothesis, exactly.

    The distribution is symmetric about m*n/2, so P(U >= u) = P(U <= m*n - u)."""
    return arrangements_up_to(m, n, m * n - ceil(u)) / comb(m + n, m)


def exact_two_sided_p(m: int, n: int, u_star: float) -> float:
    return min(1.0, 2.0 * u_upper_tail(m, n, u_star))


@pandas_udf(DoubleType())
def exact_mann_whitney_p(n_a: pd.Series, n_b: pd.Series, u_star: pd.Series) -> pd.Series:
    """Two-sided exact p-value per summary row (Arrow batches)."""
    return pd.Series(
        [exact_two_sided_p(int(a), int(b), float(u)) for a, b, u in zip(n_a, n_b, u_star)],
        dtype="float64",
    )


# Ship this module's code with each task, so Python workers need no install
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
