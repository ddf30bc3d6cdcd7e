"""Scalar statistics as Spark columns: tail probabilities, quantiles, ratios, text.

Spark has no ``erf`` or Student t distribution, but Apache Commons Math ships
with it, and ``java_method`` calls its static functions on the executors. These
run once per fitted model, never per panel cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 97.5% quantile of the standard normal distribution.
NORMAL_Q975 = 1.959963984540054

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normal_two_sided_p(z: Column | str) -> Column:
    """Two-sided tail probability of a standard normal statistic."""
    zc = F.abs(_col(z)) / math.sqrt(2.0)
    return F.when(
        zc.isNotNull() & ~F.isnan(zc),
        F.call_function("java_method", F.lit(_ERF), F.lit("erfc"), zc).cast("double"),
    )


def student_t_two_sided_p(t: Column | str, df: Column | str) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom.

    Uses P(|T| > t) = I_{df/(df+t^2)}(df/2, 1/2), the regularized incomplete beta.
    """
    tc, dc = _col(t), _col(df).cast("double")
    x = dc / (dc + tc * tc)
    return F.when(
        tc.isNotNull() & ~F.isnan(tc) & (dc > 0),
        F.call_function(
            "java_method",
            F.lit(_BETA),
            F.lit("regularizedBeta"),
            x,
            dc / 2.0,
            F.lit(0.5),
        ).cast("double"),
    )


def f_one_df_p(f: Column | str, df2: Column | str) -> Column:
    """Upper tail of F(1, df2), which equals the two-sided t tail of sqrt(F)."""
    return student_t_two_sided_p(F.sqrt(_col(f)), df2)


def student_t_q975(df: Column | str) -> Column:
    """97.5% quantile of Student's t, by bisection on the tail probability.

    Sixty halvings of [0, 200] leave an interval far below double precision.
    """
    d = _col(df).cast("double")

    def step(acc: Column, i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2
        tail = F.call_function("java_method", F.lit(_BETA), F.lit("regularizedBeta"), d / (d + mid * mid), d / 2.0, F.lit(0.5))
        return F.when(tail.cast("double") > 0.05, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )

    search = F.aggregate(
        F.sequence(F.lit(1), F.lit(60)),
        F.struct(F.lit(0.0).alias("lo"), F.lit(200.0).alias("hi")),
        step,
        lambda acc: (acc["lo"] + acc["hi"]) / 2,
    )
    return F.when(d > 0, search)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when the denominator is NULL or zero."""
    return F.try_divide(_col(num), _col(den))


def annualize(c: Column | str, kind: str, periods_per_year: int = 12) -> Column:
    """Scale a monthly figure to a year: Sharpe ratios by sqrt(12), means by 12."""
    if kind == "sharpe":
        return _col(c) * math.sqrt(periods_per_year)
    if kind in ("mean", "alpha"):
        return _col(c) * periods_per_year
    raise ValueError(f"unknown annualization kind {kind!r}")


def format_metric(c: Column | str, digits: int = 4, style: str = "fixed") -> Column:
    """Render a figure as report text.

    ``round`` gives the number rounded half-to-even as plain decimal text;
    ``fixed`` fixed-point text with ``digits`` places; ``percent`` the value
    times 100 with a ``%`` sign. A missing figure has no text (NULL).
    """
    v = _col(c)
    if style == "round":
        return F.bround(v.try_cast(f"decimal(38,{digits + 2})"), digits).cast("string")
    if style == "fixed":
        return F.when(v.isNotNull(), F.format_string(f"%.{digits}f", v))
    if style == "percent":
        return F.when(v.isNotNull(), F.concat(F.format_string(f"%.{digits}f", v * 100.0), F.lit("%")))
    raise ValueError(f"unknown format style {style!r}")
