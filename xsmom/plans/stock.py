"""Studies of the stock universes: signals, top/bottom-k legs, the long-short spread.

The stock panel is long (a row per universe, asset and month) and one broad
universe may hold a large share of all rows, so the panel is shuffled by asset
once (to pick the winning loads and for the trailing window) and by month once
(to pick the legs). Everything after the legs is one row per universe and month.

Parameters default to the classic study: a 12-month signal, legs of 15,
Newey-West errors with 6 lags.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.functions.stats import format_metric
from xsmom.operators import ingest
from xsmom.operators.panel import lag_periods, signal_breadth, trailing_mean, universe_size as panel_universe_size, with_period_idx
from xsmom.operators.portfolio import long_short, rolling_sum, sharpe_stats, to_long_series
from xsmom.operators.ranks import rank_signals_split, top_bottom_k as pick_top_bottom_k
from xsmom.operators.regression import (
    classical_se,
    coefficient_table,
    fit_summary,
    hac_by_lags,
    market_model,
    regression_moments,
    residual_diagnostics,
)
from xsmom.operators.runs import flag_worst, yearly_runs
from xsmom.operators.stability import rank_persistence as signal_rank_persistence
from xsmom.operators.wealth import max_drawdown, wealth_curves
from xsmom.sources.tables import read_table

U = ("universe_id",)
STUDY_COLUMNS = (
    "universe_id", "first_period", "last_period", "n_obs", "mean", "sd", "sharpe", "sharpe_annual",
    "alpha", "beta", "alpha_annual", "se_alpha", "se_beta", "hac_se_alpha", "hac_se_beta",
)


# ------------------------------------------------------------ compositions


def stock_signals(panel: DataFrame, lookback: int = 12, calendar: DataFrame | None = None) -> DataFrame:
    """The panel with ``period_idx`` and the trailing ``signal``."""
    return trailing_mean(with_period_idx(panel, U, calendar=calendar), lookback, U, "asset_id")


def spread_series(signals: DataFrame, k: int = 15) -> DataFrame:
    """Monthly winner, loser and spread returns of the top/bottom-k legs."""
    legs = pick_top_bottom_k(signals, k, U, "asset_id")
    return long_short(legs, U).select("universe_id", "period", "winner", "loser", "spread")


def spread_study(series: DataFrame, factors: DataFrame, maxlags: int = 6, by: tuple[str, ...] = U) -> DataFrame:
    """Coverage, Sharpe ratio and market regression of a spread series per group.

    A group's months are added up in time order, so its figures do not depend on how the rows were dealt out.
    """
    series = series.repartition(*by).sortWithinPartitions(*by, "period")
    stats = series.groupBy(*by).agg(
        F.min(F.when(F.col("spread").isNotNull(), F.col("period"))).alias("first_period"),
        F.max("period").alias("last_period"),
        F.count("spread").alias("n_obs"),
        F.avg("spread").alias("mean"),
        F.stddev_samp("spread").alias("sd"),
    ).withColumn("sharpe", F.try_divide(F.col("mean"), F.col("sd"))).withColumn("sharpe_annual", F.col("sharpe") * math.sqrt(12))
    sample = series.join(factors.select(*by, "period", "mkt_rf"), [*by, "period"])
    fit = market_model(sample, by, "spread", "mkt_rf", maxlags).drop("n")
    return stats.join(fit, list(by), "left").select(*by, *STUDY_COLUMNS[1:])


def strategy_months(series: DataFrame, factors: DataFrame) -> DataFrame:
    """Spread months that also have a factor row, with rf and mkt_rf attached."""
    return series.join(factors.select("universe_id", "period", "rf", "mkt_rf"), ["universe_id", "period"])


def regression_sample(series: DataFrame, factors: DataFrame) -> DataFrame:
    return series.join(factors.select("universe_id", "period", "mkt_rf"), ["universe_id", "period"])


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_stock_panel(read_table(spark, data_dir, "stock_returns"))


def _factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.clean_factor_series(read_table(spark, data_dir, "factor_returns"))


def _signals(spark: SparkSession, data_dir: str, lookback: int = 12) -> DataFrame:
    """Signals of the clean stock panel, numbered by the calendar of raw month labels."""
    raw = read_table(spark, data_dir, "stock_returns")
    return stock_signals(ingest.clean_stock_panel(raw), lookback, ingest.stock_calendar(raw))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_series(_signals(spark, data_dir))


# --------------------------------------------------------------------- jobs


def universe_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets per stock universe and month, with and without a return, and overall."""
    return panel_universe_size(_panel(spark, data_dir), U, "asset_id").select(
        "universe_id", "period", "n_month", "n_returns", "n_universe"
    )


def trailing_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel cell with its 12-month trailing mean return (current month excluded)."""
    return _signals(spark, data_dir).select(
        "universe_id", "asset_id", "period", F.col("period_idx").cast("int").alias("period_idx"), "ret", "signal"
    )


def lag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel cell with the same asset's return of the previous universe month."""
    raw = read_table(spark, data_dir, "stock_returns")
    p = with_period_idx(ingest.clean_stock_panel(raw), U, calendar=ingest.stock_calendar(raw))
    return lag_periods(p, "ret", 1, U, "asset_id", "prev_ret").select("universe_id", "asset_id", "period", "ret", "prev_ret")


def signal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending signal ranks of each universe month in the three tie conventions."""
    r = rank_signals_split(_signals(spark, data_dir), U, "asset_id")
    return r.select("universe_id", "asset_id", "period", "signal", "rank_min", "rank_first", "rank_average", "n")


def require_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per universe month: defined signals and whether there are enough for two legs of 15."""
    return signal_breadth(_signals(spark, data_dir), 30, U).select("universe_id", "period", "n_signals", "eligible")


def top_bottom_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 highest- and 15 lowest-signal assets of each eligible universe month."""
    legs = pick_top_bottom_k(_signals(spark, data_dir), 15, U, "asset_id")
    return legs.select("universe_id", "period", "asset_id", "signal", "is_winner", "is_loser")


def long_short_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly equal-weight winner, loser and spread returns of every stock universe."""
    return _series(spark, data_dir)


def long_short_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock universe: coverage, Sharpe ratio, alpha and beta with both kinds of errors."""
    return spread_study(_series(spark, data_dir), _factors(spark, data_dir), 6)


def write_long_short_study(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the long-short study, a row for each universe, to ``{out_dir}/long_short_study``; a rerun replaces it."""
    long_short_study(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/long_short_study")


def corrected_long_short_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-short study rerun on the panel after the correction feed is applied."""
    panel = ingest.apply_corrections(_panel(spark, data_dir), read_table(spark, data_dir, "return_corrections"))
    return spread_study(spread_series(stock_signals(panel)), _factors(spark, data_dir), 6)


def _wealth(series: DataFrame, factors: DataFrame, funded: bool = True) -> DataFrame:
    months = strategy_months(series, factors)
    long_short_ret = F.col("spread") + F.col("rf") if funded else F.col("spread")
    s = to_long_series(
        months,
        ["universe_id", "period"],
        {"winner": "winner", "loser": "loser", "long_short": long_short_ret, "market": F.col("mkt_rf") + F.col("rf")},
    )
    return wealth_curves(s).select("universe_id", "strategy", "period", "ret", "wealth", "rebased")


def wealth_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebased wealth of winner, loser, funded long-short and market per stock universe."""
    return _wealth(_series(spark, data_dir), _factors(spark, data_dir), funded=True)


def wealth_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of each rebased wealth curve of the stock universes, with its peak, trough and recovery."""
    return max_drawdown(wealth_study(spark, data_dir)).select(
        "universe_id", "strategy", "max_drawdown", "peak_period", "peak_wealth", "trough_period", "trough_wealth", "recovery_period"
    )


def rank_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock universe month: rank correlation of the signals with the previous month's.

    A high correlation means the momentum ordering carries over, so legs
    change little from month to month; a low one means heavy rebalancing.
    """
    return signal_rank_persistence(_signals(spark, data_dir), U, "asset_id").select("universe_id", "period", "n_pairs", "rank_corr")


def _excess_series(series: DataFrame, factors: DataFrame, with_market: bool = True) -> DataFrame:
    months = strategy_months(series, factors)
    strategies = {
        "winner_excess": F.col("winner") - F.col("rf"),
        "loser_excess": F.col("loser") - F.col("rf"),
        "spread": F.col("spread"),
    }
    if with_market:
        strategies["market_excess"] = F.col("mkt_rf")
    return to_long_series(months, ["universe_id", "period", "mkt_rf"], strategies)


def strategy_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, deviation and Sharpe ratio of every strategy series of every stock universe."""
    s = _excess_series(_series(spark, data_dir), _factors(spark, data_dir))
    return (
        sharpe_stats(s, ("universe_id", "strategy"), "ret")
        .where(F.col("n") > 0)
        .select("universe_id", "strategy", "n", "mean", "sd", "sharpe", "sharpe_annual")
    )


def market_model_all_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alpha and beta on the market of the winner, loser and spread series, classical errors."""
    s = _excess_series(_series(spark, data_dir), _factors(spark, data_dir), with_market=False)
    m = regression_moments(s, ("universe_id", "strategy"), "ret", "mkt_rf", 0)
    return m.where(F.col("beta").isNotNull()).select(
        "universe_id",
        "strategy",
        "n",
        "alpha",
        "beta",
        (F.col("alpha") * 12.0).alias("alpha_annual"),
        classical_se("a").alias("se_alpha"),
        classical_se("b").alias("se_beta"),
        F.when(F.col("syy") > 0, 1.0 - F.col("ssr") / F.col("syy")).alias("r2"),
    )


def _moments(spark: SparkSession, data_dir: str, max_lag: int = 6) -> DataFrame:
    sample = regression_sample(_series(spark, data_dir), _factors(spark, data_dir))
    return regression_moments(sample, U, "spread", "mkt_rf", max_lag)


def regression_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2, adjusted R2, F test, likelihood, AIC and BIC of the spread-on-market fit."""
    return fit_summary(_moments(spark, data_dir), U)


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the spread-on-market fit under classical and Newey-West errors."""
    return coefficient_table(_moments(spark, data_dir), U, 6)


def regression_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durbin-Watson, skew, kurtosis, normality tests and condition number of the fit."""
    return residual_diagnostics(_moments(spark, data_dir), U)


def hac_lag_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newey-West errors of alpha and beta for lag lengths 0 to 12."""
    return hac_by_lags(_moments(spark, data_dir, 12), U, list(range(13))).select(
        "universe_id", F.col("maxlags").cast("int").alias("maxlags"), "hac_se_alpha", "hac_se_beta"
    )


def rolling_three_month_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's spread plus the two previous rows of the universe's series."""
    return rolling_sum(_series(spark, data_dir), 3, U, "spread", "sum3").select("universe_id", "period", "spread", "sum3")


def yearly_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpe ratio of the spread within each calendar year of each stock universe."""
    s = _series(spark, data_dir).withColumn("year", F.year("period"))
    return sharpe_stats(s, ("universe_id", "year"), "spread").select("universe_id", "year", "n", "mean", "sd", "sharpe_annual")


def crash_window(series: DataFrame, factors: DataFrame, year: int, n: int = 3) -> DataFrame:
    """The months of the worst ``n``-row run of a year's spread rows, per universe."""
    s = series.where(F.year("period") == year).select("universe_id", "period", "spread")
    runs = flag_worst(yearly_runs(s, n, U, "spread"), n, U).where("in_worst")
    mkt = factors.select("universe_id", "period", "mkt_rf")
    return runs.join(mkt, ["universe_id", "period"], "left").select(
        "universe_id", "period", "spread", "mkt_rf", "window_sum", "window_end"
    )


def stock_crash_study(spark: SparkSession, data_dir: str, year: int = 2009) -> DataFrame:
    """The worst three consecutive spread months of 2009 per stock universe."""
    return crash_window(_series(spark, data_dir), _factors(spark, data_dir), year)


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-short study's headline figures as report text, a row per universe and figure.

    ``rounded`` is the value rounded half-to-even to 6 places (4 for ratios),
    ``fixed`` fixed-point text and ``percent`` percent text for returns.
    """
    study = long_short_study(spark, data_dir)
    figures = {
        "mean": ("return", 6), "sd": ("return", 6), "sharpe": ("ratio", 4), "sharpe_annual": ("ratio", 4),
        "alpha": ("return", 6), "alpha_annual": ("return", 4), "beta": ("ratio", 4),
        "se_alpha": ("return", 6), "se_beta": ("ratio", 4), "hac_se_alpha": ("return", 6), "hac_se_beta": ("ratio", 4),
    }
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).alias("value"),
            format_metric(name, digits, "round").alias("rounded"),
            format_metric(name, digits, "fixed").alias("fixed"),
            (format_metric(name, 2, "percent") if kind == "return" else F.lit(None).cast("string")).alias("percent"),
        )
        for name, (kind, digits) in figures.items()
    ])
    return study.select("universe_id", F.inline(rows))
