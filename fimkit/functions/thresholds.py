"""Exact minimum-count thresholds.

``min_count = ceil(min_support * m)`` is computed in exact decimal
arithmetic: the support is read from its decimal text, so 0.07 x 100 gives
7 and not the 8 that binary floating point would give.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def check_support(min_support: float) -> None:
    if not (0 < float(min_support) <= 1):
        raise ValueError(f"min_support must be in (0, 1], got {min_support!r}")


def min_count(min_support: float, m: int) -> int:
    """Exact ``ceil(min_support * m)`` for a scalar ``m``."""
    check_support(min_support)
    return math.ceil(Fraction(str(min_support)) * int(m))


def min_count_col(min_support: float, m: Column) -> Column:
    """Exact ``ceil(min_support * m)`` as a Spark expression (bigint)."""
    check_support(min_support)
    s = Decimal(str(min_support))
    prod = m.cast("decimal(20,0)") * F.lit(s)
    return F.ceil(prod).cast("bigint")
