"""How sure a mean or a Sharpe ratio of a monthly series is.

A group's series has one row for each month, so it is bounded by the calendar
and its windows and resamples fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mean_with_errors(series: DataFrame, by: Sequence[str], value: str, maxlags: int = 6) -> DataFrame:
    """Per group: ``n``, ``mean``, share of positive values, and the mean's classical and Newey-West errors.

    Lags count the group's rows in time order; their Bartlett weights fall from
    one to zero at ``maxlags`` + 1.
    """
    order = Window.partitionBy(*by).orderBy("period")
    u = series.where(F.col(value).isNotNull()).withColumn("_u", F.col(value) - F.avg(value).over(Window.partitionBy(*by)))
    near = F.col("_u")
    for lag in range(1, maxlags + 1):
        near = near + 2.0 * (1.0 - lag / (maxlags + 1.0)) * F.coalesce(F.lag("_u", lag).over(order), F.lit(0.0))
    n = F.count(F.lit(1))
    return (
        u.withColumn("_v", F.col("_u") * near)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            F.avg(value).alias("mean"),
            F.avg((F.col(value) > 0).cast("double")).alias("share_positive"),
            (F.stddev_samp(value) / F.sqrt(n)).alias("std_error"),
            (F.sqrt(F.greatest(F.sum("_v"), F.lit(0.0))) / n).alias("hac_std_error"),
        )
    )


def circular_blocks(n: int, resamples: int, block: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First rows and lengths of the blocks that make up each resample of ``n`` rows; the last block is cut to fit."""
    starts = np.random.default_rng(seed).integers(0, n, (resamples, -(-n // block)))
    length = np.full(starts.shape[1], block)
    length[-1] = n - block * (len(length) - 1)
    return starts, length


def group_seed(key: list) -> int:
    """A seed that depends on the group's key alone, so that a repeated run draws the same."""
    return int(pd.util.hash_array(np.array([repr(key)], object))[0])


def block_sharpe_ratios(x: np.ndarray, resamples: int, block: int, seed: int, periods_per_year: int = 12) -> np.ndarray:
    """Annual Sharpe ratios of resamples of a series, drawn in circular blocks.

    Running sums over the series, continued from its end to its start, give the
    sums of a block by one subtraction. Resamples without deviation are left out.
    """
    n = len(x)
    centre = x.mean()
    around = np.resize(x - centre, n + block)
    runs = [np.r_[0.0, np.cumsum(v)] for v in (around, around * around)]
    starts, length = circular_blocks(n, resamples, block, seed)
    total, squares = ((r[starts + length] - r[starts]).sum(axis=1) for r in runs)
    variance = (squares - total * total / n) / (n - 1)
    some = variance > 1e-12 * squares.max(initial=0.0) / n
    return (centre + total[some] / n) / np.sqrt(variance[some]) * np.sqrt(periods_per_year)


def sharpe_intervals(series: DataFrame, by: Sequence[str] = ("universe_id",), value: str = "spread", resamples: int = 20_000, block: int = 12, minimum: int = 24, digits: int = 12) -> DataFrame:
    """Per group: the annual Sharpe ratio with its 95 % interval and the chance that it is below 0.

    Groups need ``minimum`` months and some deviation. Draws depend on the
    group alone, and values are rounded first, so that a repeated run gives the
    same rows. With 20,000 resamples the chance is right within 0.02 and the
    ends of the interval within a tenth of its width, with five deviations to spare.
    """

    def resample(frame: pd.DataFrame) -> pd.DataFrame:
        x = frame.sort_values("period")[value].to_numpy()
        deviation = x.std(ddof=1) if len(x) > 1 else 0.0
        if len(x) < minimum or not deviation > 1e-12:
            return pd.DataFrame(columns=columns)
        key = [frame[c].iloc[0] for c in by]
        drawn = block_sharpe_ratios(x, resamples, block, group_seed(key))
        low, high = np.quantile(drawn, (0.025, 0.975))
        return pd.DataFrame([(*key, len(x), x.mean() / deviation * np.sqrt(12), low, high, (drawn < 0).mean())], columns=columns)

    columns = [*by, "n_obs", "sharpe_annual", "ci_low", "ci_high", "p_negative"]
    kinds = dict(series.dtypes)
    schema = "".join(f"{c} {kinds[c]}, " for c in by) + "n_obs bigint, sharpe_annual double, ci_low double, ci_high double, p_negative double"
    rows = series.where(F.col(value).isNotNull()).select(*by, "period", F.round(value, digits).alias(value))
    return rows.groupBy(*by).applyInPandas(resample, schema)


def block_luck(x: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many standard errors the mean of each resample lies above that of the series.

    ``x`` is NaN in months without a value. A resample that draws none of the
    others has no luck (minus infinity).
    """
    there = ~np.isnan(x)
    n, error = there.sum(), np.nanstd(x, ddof=1) / np.sqrt(there.sum())
    runs = [np.r_[0.0, np.cumsum(np.resize(v, len(x) + length.max()))] for v in (np.where(there, x - np.nanmean(x), 0.0), there.astype(float))]
    total, drawn = ((r[starts + length] - r[starts]).sum(axis=1) for r in runs)
    return np.where(drawn > 0, total / np.maximum(drawn, 1) / error, -np.inf)


def best_of_many(series: DataFrame, by: str = "universe_id", member: str = "config_id", value: str = "spread", resamples: int = 20_000, block: int = 12, minimum: int = 24, digits: int = 12) -> DataFrame:
    """Per group: the member with the highest t-statistic, and the chance to reach it without any true mean.

    ``p_single`` looks at that member alone, ``p_value`` at the luckiest of all
    members, drawn in the same months. Members with fewer than ``minimum``
    months or without deviation take no part; a group without members has no
    row. A task holds one group: a row for each month and member.
    """

    def test(frame: pd.DataFrame) -> pd.DataFrame:
        table = frame.pivot(index="period", columns=member, values=value).sort_index()
        table = table.loc[:, (table.count() >= minimum) & (table.std(ddof=1) >= 1e-12)].dropna(how="all")
        if table.empty:
            return pd.DataFrame(columns=columns)
        t = (table.mean() / (table.std(ddof=1) / np.sqrt(table.count()))).round(12).sort_index()
        best, reached = t.idxmax(), t.max()
        starts, length = circular_blocks(len(table), resamples, block, group_seed([frame[by].iloc[0]]))
        luck = {c: block_luck(table[c].to_numpy(), starts, length) for c in table}
        single, any_ = ((x >= reached).mean() for x in (luck[best], np.maximum.reduce(list(luck.values()))))
        return pd.DataFrame([(frame[by].iloc[0], len(table), table.shape[1], best, reached, single, any_)], columns=columns)

    columns = [by, "n_months", "n_configs", "best_config", "t_stat", "p_single", "p_value"]
    kinds = dict(series.dtypes)
    schema = f"{by} {kinds[by]}, n_months bigint, n_configs bigint, best_config {kinds[member]}, t_stat double, p_single double, p_value double"
    rows = series.where(F.col(value).isNotNull()).select(by, member, "period", F.round(value, digits).alias(value))
    return rows.groupBy(by).applyInPandas(test, schema)
