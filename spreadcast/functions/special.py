"""Special functions Spark SQL lacks: log-gamma as a column expression, erfc as a
small vectorized helper."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_TWO_PI = 0.5 * math.log(2.0 * math.pi)
_SHIFT = 8


def log_gamma(z: Column) -> Column:
    """ln Γ(z) for z > 0, accurate to about 1e-12.

    Shifts the argument by 8 with Γ(z) = Γ(z + 8) / (z·(z+1)···(z+7)) and uses
    Stirling's series with terms up to z⁻⁷ for the shifted value.
    """
    zz = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / zz
    inv2 = inv * inv
    series = (
        (zz - F.lit(0.5)) * F.log(zz) - zz + F.lit(_HALF_LOG_TWO_PI)
        + inv * (F.lit(1.0 / 12) - inv2 * (F.lit(1.0 / 360) - inv2 * (F.lit(1.0 / 1260) - inv2 * F.lit(1.0 / 1680))))
    )
    shift = F.log(z)
    for i in range(1, _SHIFT):
        shift = shift + F.log(z + F.lit(float(i)))
    return series - shift


def log_factorial(y: Column) -> Column:
    """ln(y!) = ln Γ(y + 1)."""
    return log_gamma(y + F.lit(1.0))


def erfc(x: Column) -> Column:
    """Complementary error function (used on small per-cascade tables only).

    The batch function is built here, so it is shipped to the Python workers
    by value and needs no import of this package there.
    """
    def batch(values: pd.Series) -> pd.Series:
        import math

        import numpy

        v = values.to_numpy(dtype=float, na_value=numpy.nan)
        out = numpy.full(v.shape, numpy.nan)
        ok = ~numpy.isnan(v)
        out[ok] = numpy.vectorize(math.erfc, otypes=[float])(v[ok])
        return pd.Series(out)

    return F.pandas_udf(batch, "double")(x)
