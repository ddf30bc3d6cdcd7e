"""Cumulative wealth of monthly return series.

Wealth is the running product of (1 + r) in period order. A missing return,
or one below -1, leaves that month's wealth missing and is skipped afterwards;
a return of exactly -1 wipes wealth out to 0 for good. Rebasing divides a
curve by its first month's wealth, so it starts at 1 and the first month's
return drops out. A series holds one row per month, so the windows per
(group, strategy) are bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cumulative_wealth(series: DataFrame, by: Sequence[str] = ("universe_id", "strategy"), ret: str = "ret") -> DataFrame:
    """Add ``wealth``, the running product of the usable growth factors."""
    growth = F.when(F.col(ret) >= -1.0, 1.0 + F.col(ret))
    w = Window.partitionBy(*by).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn("_g", growth).withColumn(
        "wealth", F.when(F.col("_g").isNotNull(), F.product("_g").over(w))
    ).drop("_g")


def rebase(curves: DataFrame, by: Sequence[str] = ("universe_id", "strategy"), col: str = "wealth") -> DataFrame:
    """Add ``rebased`` = wealth / first month's wealth, NULL when that is NULL or 0."""
    w = Window.partitionBy(*by).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return curves.withColumn("rebased", F.try_divide(F.col(col), F.first(col).over(w)))


def wealth_curves(series: DataFrame, by: Sequence[str] = ("universe_id", "strategy"), ret: str = "ret") -> DataFrame:
    """Wealth and rebased wealth of every (group, strategy) series."""
    return rebase(cumulative_wealth(series, by, ret), by)


def max_drawdown(curves: DataFrame, by: Sequence[str] = ("universe_id", "strategy"), col: str = "rebased") -> DataFrame:
    """Per (group, strategy): the deepest fall of a wealth curve below its running peak.

    ``max_drawdown`` is trough / peak - 1 at the deepest month (earliest on
    ties), 0 when the curve never falls. ``peak_period`` is the latest month
    at or before the trough where the curve stood at its running peak and
    ``recovery_period`` the first later month back at that peak (NULL when
    it never gets there). Without a fall the months and wealths are NULL.
    Months without wealth are skipped; a curve whose peak is 0 gives no row.

    One window partitioning per (group, strategy) carries the running peak,
    the peak month and the deepest point; a curve has one row per month.
    """
    v = F.col(col)
    run = Window.partitionBy(*by).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = curves.where(v.isNotNull()).withColumn("_peak", F.max(v).over(run))
    marked = peaks.withColumn("_peak_at", F.max(F.when(v >= F.col("_peak"), F.col("period"))).over(run)).withColumn(
        "_dd", F.try_divide(v, F.col("_peak")) - 1.0
    )
    point = F.struct(
        F.col("_dd").alias("dd"), F.col("period").alias("at"), F.col("_peak_at").alias("peak_at"),
        F.col("_peak").alias("peak"), v.alias("value"),
    )
    deepest = marked.withColumn("_t", F.min(F.when(F.col("_dd").isNotNull(), point)).over(Window.partitionBy(*by)))
    back = (F.col("period") > F.col("_t.at")) & (v >= F.col("_t.peak"))
    fell = F.col("_t.dd") < 0
    return (
        deepest.where(F.col("_t").isNotNull())
        .groupBy(*by)
        .agg(F.max("_t").alias("_t"), F.min(F.when(back, F.col("period"))).alias("_back"))
        .select(
            *by,
            F.col("_t.dd").alias("max_drawdown"),
            F.when(fell, F.col("_t.peak_at")).alias("peak_period"),
            F.when(fell, F.col("_t.peak")).alias("peak_wealth"),
            F.when(fell, F.col("_t.at")).alias("trough_period"),
            F.when(fell, F.col("_t.value")).alias("trough_wealth"),
            F.when(fell, F.col("_back")).alias("recovery_period"),
        )
    )
