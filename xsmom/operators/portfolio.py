"""Portfolio returns from leg membership, and statistics of monthly series.

Leg returns are equal-weight means of the members' current-month returns,
skipping members without a return; an empty or all-missing leg has no return.
A *series* table has one row per (group, strategy, month) or a column per
strategy; its statistics are plain grouped aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def leg_returns(legs: DataFrame, by: Sequence[str] = ("universe_id",), ret: str = "ret") -> DataFrame:
    """Per (group, month): equal-weight winner and loser returns (NULL for an empty leg)."""
    return legs.groupBy(*by, "period").agg(
        F.avg(F.when(F.col("is_winner"), F.col(ret))).alias("winner"),
        F.avg(F.when(F.col("is_loser"), F.col(ret))).alias("loser"),
    )


def long_short(legs: DataFrame, by: Sequence[str] = ("universe_id",), ret: str = "ret") -> DataFrame:
    """Winner, loser and spread = winner - loser for months where both legs have a return.

    The spread is already an excess return: the risk-free rate cancels.
    """
    return (
        leg_returns(legs, by, ret)
        .where(F.col("winner").isNotNull() & F.col("loser").isNotNull())
        .withColumn("spread", F.col("winner") - F.col("loser"))
    )


def excess_return(ret: str, rf: str = "rf"):
    """Portfolio return minus the risk-free rate."""
    return F.col(ret) - F.col(rf)


def total_return(excess: str, rf: str = "rf"):
    """An excess return plus the risk-free rate."""
    return F.col(excess) + F.col(rf)


def to_long_series(df: DataFrame, keys: Sequence[str], strategies: dict[str, object]) -> DataFrame:
    """Stack strategy columns into (keys..., strategy, ret) rows.

    ``strategies`` maps each strategy name to a column name or expression.
    """
    items = [F.struct(F.lit(name).alias("strategy"), (F.col(c) if isinstance(c, str) else c).alias("ret")) for name, c in strategies.items()]
    return df.select(*keys, F.inline(F.array(*items)))


def sharpe_stats(series: DataFrame, by: Sequence[str], value: str = "ret", periods_per_year: int = 12) -> DataFrame:
    """Count, mean, sample deviation and monthly and annual Sharpe ratio per group.

    The ratio is NULL when the deviation is zero or undefined.
    """
    return (
        series.groupBy(*by)
        .agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"))
        .withColumn("sharpe", F.try_divide(F.col("mean"), F.col("sd")))
        .withColumn("sharpe_annual", F.col("sharpe") * math.sqrt(periods_per_year))
    )


def coverage(series: DataFrame, by: Sequence[str], value: str = "ret") -> DataFrame:
    """First month with a value, last month and number of observations."""
    return series.groupBy(*by).agg(
        F.min(F.when(F.col(value).isNotNull(), F.col("period"))).alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(value).alias("n_obs"),
    )


def reindex_periods(periods: DataFrame, df: DataFrame, on: Sequence[str] = ("universe_id", "period")) -> DataFrame:
    """Look a table up on another table's months; absent months get NULLs."""
    return periods.join(df, list(on), "left")


def common_periods(*tables: DataFrame, on: Sequence[str] = ("universe_id", "period")) -> DataFrame:
    """Months present in every table."""
    out = tables[0].select(*on)
    for t in tables[1:]:
        out = out.intersect(t.select(*on))
    return out


def rolling_sum(series: DataFrame, n: int = 3, by: Sequence[str] = ("universe_id",), value: str = "spread", out: str = "sum3") -> DataFrame:
    """Sum of a row and the ``n - 1`` rows before it in period order; NULL unless all exist.

    Rows count, not calendar months: a dropped month is bridged.
    """
    w = Window.partitionBy(*by).orderBy("period").rowsBetween(-(n - 1), 0)
    return series.withColumn(out, F.when(F.count(value).over(w) == n, F.sum(value).over(w)))
