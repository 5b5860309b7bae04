"""Reproducible per-row random draws from a hash of the row key and a seed.

``rand(seed)`` depends on how rows fall into partitions; these draws depend
only on (tag, seed, key), so results are the same under any partitioning or
row order.  The hash is Spark's native xxhash64.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def uniform(seed, tag: str, *keys) -> Column:
    """Uniform double in [0, 1) from (tag, seed, keys)."""
    h = F.xxhash64(F.lit(tag), F.lit(seed) if not isinstance(seed, Column) else seed,
                   *[_c(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def standard_normal(seed, tag: str, *keys) -> Column:
    """Standard normal draw by the Box-Muller transform of two hash uniforms."""
    u1 = uniform(seed, tag + ":r", *keys)
    u2 = uniform(seed, tag + ":t", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)


def poisson(u: Column, mean: float = 1.0, max_k: int = 30) -> Column:
    """Poisson(mean) draw by inverting its CDF at the uniform ``u``."""
    expr = None
    cdf = 0.0
    pmf = math.exp(-mean)
    for k in range(max_k):
        cdf += pmf
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        pmf *= mean / (k + 1)
    return expr.otherwise(F.lit(max_k)).cast("int")


def categorical(u: Column, labels: list[str], weights: list[Column]) -> Column:
    """Pick ``labels[i]`` where ``u`` falls in the cumulative, normalised ``weights``."""
    total = weights[0]
    for w in weights[1:]:
        total = total + w
    expr = None
    cum = None
    for label, w in zip(labels[:-1], weights[:-1]):
        cum = w if cum is None else cum + w
        cond = u * total < cum
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
