"""Column expressions shared by the operators.

Everything here returns a pyspark Column built from built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; Spark treats NaN as a large number otherwise."""
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def is_missing(c: str | Column) -> Column:
    """True when the value is null or NaN."""
    x = col_(c)
    return x.isNull() | F.isnan(x)


def round_sig_figs(c: str | Column, p: int) -> Column:
    """Round to p significant figures, half to even.

    The scale is 10^(p - 1 - floor(log10|x|)); zero and non-finite values use a
    scale of one and so pass through unchanged.
    """
    x = col_(c)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & (x != 0)
    mag = F.when(finite, F.pow(F.lit(10.0), F.lit(p - 1) - F.floor(F.log10(F.abs(x))))) \
        .otherwise(F.lit(1.0))
    return F.rint(x * mag) / mag


def normal_two_sided_alpha(z: float) -> float:
    """alpha = 2 - 2*Phi(z) for a band of z standard errors."""
    return math.erfc(z / math.sqrt(2.0))
