"""Two-sided p-values of the two-sample Kolmogorov-Smirnov test."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EXACT_SAMPLE_SIZE = 10_000
MIN_P_VALUE = 1e-300


def exact_p_value(statistic: float, n: int, m: int) -> float:
    """Return the probability that a random interleaving of ``n`` and ``m`` untied values reaches ``statistic``.

    Values are drawn one at a time. ``mass[i]`` is the probability that ``offset + i`` of them came from the
    first sample and the statistic has not been reached yet. Summing the mass that does reach it avoids
    subtraction, which keeps very small p-values accurate.
    """
    n, m = min(n, m), max(n, m)
    threshold, total = round(statistic * n * m), n + m
    mass = np.ones(1)
    offset = 0
    tail_probability = 0.0
    for num_drawn in range(total):
        first_counts = np.arange(offset, offset + len(mass))
        next_mass = np.zeros(len(mass) + 1)
        next_mass[1:] = mass * (n - first_counts)
        next_mass[:-1] += mass * (m - num_drawn + first_counts)
        next_mass /= total - num_drawn
        # After k draws with i from the first sample, the empirical CDFs differ by |i * total - k * n| / (n * m).
        centre = (num_drawn + 1) * n
        start = max((centre - threshold) // total + 1 - offset, 0)
        stop = max((centre + threshold - 1) // total + 1 - offset, start)
        tail_probability += next_mass[:start].sum() + next_mass[stop:].sum()
        mass = next_mass[start : min(stop, n + 1 - offset)]
        offset = offset + start
        if not len(mass):
            break
    return tail_probability


def asymptotic_p_value(statistic: float, n: int, m: int) -> float:
    """Approximate the p-value for large samples using the limiting Kolmogorov distribution."""
    scaled = statistic * math.sqrt(n * m / (n + m))
    if scaled < 0.1:
        return 1.0
    return 2 * math.fsum(
        (-1) ** (k - 1) * math.exp(-2 * (k * scaled) ** 2) for k in range(1, 101)
    )


def p_value(statistic: float, n: int, m: int) -> float:
    """Return the exact p-value if both samples are small enough, otherwise the asymptotic approximation."""
    if statistic == 0:
        return 1.0
    method = exact_p_value if max(n, m) <= MAX_EXACT_SAMPLE_SIZE else asymptotic_p_value
    probability = method(statistic, n, m)
    return min(probability, 1.0) if probability >= MIN_P_VALUE else 0.0


def _p_values(
    statistics: pd.Series, first_sizes: pd.Series, second_sizes: pd.Series
) -> pd.Series:
    tests = zip(statistics, first_sizes, second_sizes)
    return pd.Series(
        [None if pd.isna(d) else p_value(d, int(n), int(m)) for d, n, m in tests],
        dtype="float64",
    )


def ks_p_value(statistic: Column, first_size: Column, second_size: Column) -> Column:
    """Apply ``p_value`` as a pandas UDF, once per test rather than per observation. A null statistic gives null."""
    return pandas_udf(_p_values, "double")(statistic, first_size, second_size)
