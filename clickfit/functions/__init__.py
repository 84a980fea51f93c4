"""Column expressions built from Spark's own functions (JVM side, codegen)."""

from clickfit.functions.loss import log_loss, probability, softplus
from clickfit.functions.sampling import (
    draw_count,
    hash_uint32,
    poisson_thresholds,
)

__all__ = [
    "draw_count",
    "hash_uint32",
    "log_loss",
    "poisson_thresholds",
    "probability",
    "softplus",
]
