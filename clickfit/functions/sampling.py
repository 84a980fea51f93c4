"""Repeatable Poisson draws keyed by seed, step and row id.

Each example gets ``k`` draws, where ``k`` follows a Poisson law with the
sampling rate as its mean.  The draw is a pure function of
``md5('seed:step:row_id')``, so it does not depend on how the data is
split, on the engine, or on the order of rows: the first 8 hex digits of
the hash, read as an unsigned 32-bit integer ``h``, are compared with the
thresholds ``T_k = floor(2^32 * P(K <= k))``; ``k`` is the number of
thresholds at most ``h``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO32 = 2.0**32
_LAST = 2**32 - 1


def poisson_thresholds(rate: float) -> list[int]:
    """Thresholds ``floor(2^32 * P(K <= k))`` for ``K ~ Poisson(rate)``.

    The list stops before a threshold reaches ``2^32 - 1``.  Terms are
    summed from the log of the probability mass, so large rates, where
    ``exp(-rate)`` underflows, still give the right list.
    """
    if rate < 0 or not math.isfinite(rate):
        raise ValueError(f"sampling rate must be finite and >= 0, got {rate}")
    if rate == 0:
        return []
    out: list[int] = []
    cdf = 0.0
    k = 0
    log_rate = math.log(rate)
    # Beyond mean + 60 sd (and at least 100 terms) the mass left is far below 2^-32.
    k_max = int(rate + 60.0 * math.sqrt(rate) + 100)
    while k <= k_max:
        cdf += math.exp(-rate + k * log_rate - math.lgamma(k + 1))
        t = math.floor(_TWO32 * min(cdf, 1.0))
        if t >= _LAST:
            break
        out.append(int(t))
        k += 1
    return out


def hash_uint32(seed, step, row_id) -> Column:
    """First 8 hex digits of ``md5('seed:step:row_id')`` as an unsigned int."""
    key = F.concat_ws(
        ":",
        F.lit(seed).cast("string") if not isinstance(seed, Column) else seed.cast("string"),
        F.lit(step).cast("string") if not isinstance(step, Column) else step.cast("string"),
        (F.col(row_id) if isinstance(row_id, str) else row_id).cast("string"),
    )
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def draw_count(h: Column, thresholds: list[int]) -> Column:
    """Number of thresholds at most ``h``: a chain of comparisons, no UDF."""
    if not thresholds:
        return F.lit(0).cast("int")
    if len(thresholds) > 64:
        # High rates give long lists; count them with one array filter.
        arr = F.array(*[F.lit(t).cast("bigint") for t in thresholds])
        return F.size(F.filter(arr, lambda t: t <= h)).cast("int")
    terms = [F.when(h >= F.lit(t), 1).otherwise(0) for t in thresholds]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")
