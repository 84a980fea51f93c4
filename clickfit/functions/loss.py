"""Sigmoid and cross-entropy as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def probability(margin) -> Column:
    """Click probability ``1 / (1 + exp(-z))``; 0 or 1 in the far tails."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(margin)))


def softplus(s) -> Column:
    """``log(1 + exp(s))`` without overflow: ``max(s, 0) + log1p(exp(-|s|))``."""
    s = _col(s)
    return F.greatest(s, F.lit(0.0)) + F.log1p(F.exp(-F.abs(s)))


def log_loss(label, margin) -> Column:
    """Cross-entropy of one example: ``-log p`` for label 1, ``-log(1-p)`` for 0.

    Written as a softplus so it stays finite and accurate for any finite
    margin: at ``z = -800`` it is 0 for label 0 and 800 for label 1.
    """
    z = _col(margin)
    s = F.when(_col(label) == 0, z).otherwise(-z)
    return softplus(s)
