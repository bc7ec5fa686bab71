"""Bin assignment and item labels.

A value's bin is the number of cutpoints strictly below it, so bins are
right-closed: a value equal to a cut falls in the lower bin. Null compares
as unknown and lands in bin 0; NaN sorts above every double in Spark and
lands in the top bin. The expression is ``size(filter(cuts, c -> x > c))``,
which stays one small expression per feature (no ``when`` chains that would
push wide tables past the JVM method-size limit for generated code).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cuts_literal(cuts: Sequence[float]) -> Column:
    if not cuts:
        return F.array().cast("array<double>")
    return F.array(*[F.lit(float(c)) for c in cuts])


def bin_index(x: Column | str, cuts: Sequence[float] | Column) -> Column:
    """Number of cuts strictly below ``x`` (int); null gives 0, NaN the number of cuts."""
    x = F.col(x) if isinstance(x, str) else x
    arr = cuts if isinstance(cuts, Column) else _cuts_literal(cuts)
    return F.size(F.filter(arr, lambda c: x > c)).cast("int")


def item_label(feature: str, bin_col: Column) -> Column:
    """Item string ``<feature>_q<bin>``, e.g. ``f3_q7``."""
    return F.concat(F.lit(f"{feature}_q"), bin_col.cast("string"))


def item_code(feature_index: int, bin_col: Column, stride: int) -> Column:
    """Compact integer item id ``feature_index * stride + bin``.

    Counting on ints instead of label strings makes the shuffle keys smaller
    and hashing cheaper; labels are restored on the (small) result.
    """
    return (F.lit(feature_index * stride) + bin_col).cast("int")


def decode_item(code: Column, features: Sequence[str], stride: int) -> Column:
    """Inverse of :func:`item_code`: the label string for an integer item id."""
    names = F.array(*[F.lit(f) for f in features])
    feature = F.element_at(names, (F.floor(code / stride) + 1).cast("int"))
    return F.concat(feature, F.lit("_q"), (code % stride).cast("string"))
