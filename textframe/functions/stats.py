"""Statistical helpers: Student t tail probability for correlation tests.

Spark has no t distribution, so the two-sided p-value is computed by a
vectorized pandas UDF that integrates the density.
It runs once per tested group, after aggregation, never per token.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with its UDF, so Python workers need not have
# the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)


def t_tails(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided tail probabilities of Student's t; NaN where undefined.

    With ``T = sqrt(df) * tan(angle)`` the density is a power of the cosine,
    so the tail is a smooth integral over a finite range, taken here by
    Gauss-Legendre quadrature for all rows at once.
    """
    t, df = np.abs(np.asarray(t, float)), np.asarray(df, float)
    valid = np.isfinite(t) & (df > 0)
    t, df = np.where(valid, t, 0.0), np.where(valid, df, 1.0)
    start, power = np.arctan2(t, np.sqrt(df)), df - 1
    # Beyond this width the density has fallen below e**-45 of its value at the start.
    slope = t / np.sqrt(df)
    width = np.minimum(np.pi / 2 - start, np.sqrt(slope**2 + 90 / np.maximum(power, 1e-9)) - slope)
    cosine = np.cos(start[:, None] + width[:, None] * (_NODES + 1) / 2)
    tail = (cosine ** power[:, None]) @ _WEIGHTS * width / 2
    whole = np.array([math.exp(math.lgamma(d / 2) - math.lgamma((d + 1) / 2)) for d in df]) * math.sqrt(math.pi) / 2
    return np.where(valid, np.minimum(tail / whole, 1.0), np.nan)


def t_two_sided_p(t: float, df: float) -> float | None:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    p = math.nan if t is None or df is None else float(t_tails([t], [df])[0])
    return None if math.isnan(p) else p


@F.pandas_udf(T.DoubleType())
def _t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(t_tails(t.to_numpy(float, na_value=np.nan), df.to_numpy(float, na_value=np.nan)))


def t_p_value(t: Column, df: Column) -> Column:
    """Column of two-sided Student t p-values (null where t or df is null)."""
    return _t_p_value(t, df.cast("double"))


def pearson_test(n: Column, sxx: Column, syy: Column, sxy: Column) -> dict[str, Column]:
    """Pearson r with t, df, p-value and 95% interval from centred sums.

    Statistics undefined by their formulas (fewer than 3 pairs, zero
    variance, ``|r| = 1``) are null rather than errors.
    """
    r = F.when((n >= 3) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    df = (n - 2).cast("long")
    open_r = r.isNotNull() & (F.abs(r) < 1.0)
    t = F.when(open_r, r * F.sqrt(df / (1.0 - r * r)))
    half = F.lit(1.959964) / F.sqrt((n - 3).cast("double"))
    ok_ci = open_r & (n > 3)
    return {
        "r": r,
        "t": t,
        "df": df,
        "p_value": F.when(t.isNotNull(), t_p_value(t, df)),
        "conf_low": F.when(ok_ci, F.tanh(F.atanh(r) - half)),
        "conf_high": F.when(ok_ci, F.tanh(F.atanh(r) + half)),
    }
