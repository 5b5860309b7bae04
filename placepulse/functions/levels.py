"""Congestion levels, score arithmetic and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordinal congestion levels and their codes, compared as exact text.
LEVELS = ["LOW", "MEDIUM", "HIGH"]
LEVEL_CODES = {"LOW": 1, "MEDIUM": 2, "HIGH": 3}

# Hours of day that count as peak hours.
PEAK_HOURS = [12, 13, 18, 19]


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def level_code(level) -> Column:
    """LOW, MEDIUM, HIGH to 1, 2, 3; any other text or NULL to NULL."""
    level = _c(level)
    expr = F.when(level == "LOW", 1).when(level == "MEDIUM", 2).when(level == "HIGH", 3)
    return expr.cast("int")


def code_level(code) -> Column:
    """1, 2, 3 back to LOW, MEDIUM, HIGH."""
    code = _c(code)
    return F.when(code == 1, "LOW").when(code == 2, "MEDIUM").when(code == 3, "HIGH")


def clamp(x, lo, hi) -> Column:
    """Bound ``x`` to [lo, hi]; NULL stays NULL."""
    x = _c(x)
    return F.when(x.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), x)))


def is_peak(hour) -> Column:
    """True for the peak hours 12, 13, 18 and 19."""
    return _c(hour).isin(PEAK_HOURS)


def half_up_ratio_cents(total, n) -> Column:
    """round(total / n, 2) half up, as integer hundredths, for integers total >= 0 and n > 0."""
    total, n = _c(total).cast("long"), _c(n).cast("long")
    return F.when(n > 0, F.floor((F.lit(200) * total + n) / (F.lit(2) * n)).cast("long"))


def cents_to_decimal(cents, precision: int = 3) -> Column:
    """Integer hundredths to DECIMAL(precision, 2), exactly."""
    return (_c(cents).cast(f"decimal({precision + 2},0)") / F.lit(100)).cast(f"decimal({precision},2)")


def exact_mean_2dp(total, n) -> Column:
    """Exact mean of integers rounded half up to 2 decimals, as DECIMAL(3,2); NULL if n = 0."""
    return cents_to_decimal(half_up_ratio_cents(total, n))


DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal_text(text) -> Column:
    """Text that is a plain decimal number after trimming spaces, as double; else NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
