"""Studies of the thirty-sector universes of the wide feed.

The wide feed is unpivoted into a long panel (a row per universe, month and
sector), so every operator is the same as for stocks with ``asset`` as the
asset column and ``asset_ord`` (the sector's column position) breaking ties.
A sector month holds 30 rows, so windows across a month are tiny; windows
through time are partitioned by (universe, sector).

Three ways of forming legs are kept apart because they give different answers:
rank thresholds on first-by-order ranks (winner and loser studies), rank
thresholds on average ranks (crash search, where a rank of 15.5 is in neither
leg), and top/bottom-k (the long-short study).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xsmom.operators import ingest
from xsmom.operators.panel import complete_months, head_periods as first_months, since, trailing_mean
from xsmom.operators.portfolio import leg_returns, long_short, sharpe_stats, to_long_series
from xsmom.operators.ranks import flag_top_half, rank_one, rank_signals, threshold_legs, top_bottom_k
from xsmom.operators.runs import flag_worst, yearly_runs
from xsmom.operators.stability import (
    asset_rank_stats,
    best_worst_halves,
    half_mean_rank as halves_mean_rank,
    leaderboard,
    mean_rank_volatility,
    turnover,
    turnover_summary as summarize_turnover,
)
from xsmom.operators.stability import rank_persistence
from xsmom.operators.wealth import max_drawdown, wealth_curves
from xsmom.plans.stock import spread_study
from xsmom.sources.tables import asset_columns, read_table, read_wide_files, write_csv, write_csv_by_universe

U = ("universe_id",)


# ------------------------------------------------------------ compositions


def sector_signals(panel: DataFrame, lookback: int = 12) -> DataFrame:
    """The sector panel with the trailing ``signal`` of each sector."""
    return trailing_mean(panel, lookback, U, "asset")


def rank_matrix(signals: DataFrame) -> DataFrame:
    """Complete months only, with the minimum-tie rank and the top-half flag."""
    complete = complete_months(signals, U)
    ranked = rank_signals(complete, U, "asset_ord")
    return flag_top_half(ranked, "n_assets", "rank_min")


def rank_stability(matrix: DataFrame) -> DataFrame:
    """Per sector: months, average rank, rank volatility, long frequency, best/worst half."""
    stats = asset_rank_stats(matrix, U, "asset", "asset_ord")
    return best_worst_halves(stats, U, "long_freq", "asset_ord")


def threshold_leg_returns(signals: DataFrame, method: str = "first", loser_max: float = 15, winner_min: float = 16) -> DataFrame:
    """Per month with a signal: winner and loser returns of rank-threshold legs."""
    ranked = rank_one(signals, method, U, "asset_ord")
    return leg_returns(threshold_legs(ranked, loser_max, winner_min), U)


def month_spreads(signals: DataFrame, kept_months: DataFrame, method: str = "average") -> DataFrame:
    """Every kept month with its threshold-leg spread (NULL when a leg is empty)."""
    legs = threshold_leg_returns(signals, method)
    spread = legs.select("universe_id", "period", (F.col("winner") - F.col("loser")).alias("spread"))
    return kept_months.join(spread, ["universe_id", "period"], "left")


def topk_series(signals: DataFrame, k: int = 15) -> DataFrame:
    """Winner, loser and spread of the top/bottom-k legs, months with both legs."""
    legs = top_bottom_k(signals, k, U, "asset_ord")
    return long_short(legs, U).select("universe_id", "period", "winner", "loser", "spread")


def rank_study(raw_wide: DataFrame, start: str | None = None) -> DataFrame:
    """The rank stability study of a wide feed, over the months from ``start`` (ISO date) on.

    Signals still use the returns before that date.
    """
    signals = sector_signals(ingest.sector_panel(raw_wide))
    return rank_stability(rank_matrix(signals if start is None else since(signals, start)))


def spread_study_of_feed(raw_wide: DataFrame, start: str | None = None, k: int = 15) -> DataFrame:
    """The long-short study of a wide feed, over the months from ``start`` (ISO date) on."""
    signals = sector_signals(ingest.sector_panel(raw_wide))
    series = topk_series(signals if start is None else since(signals, start), k)
    return spread_study(series, ingest.sector_factor_series(raw_wide), 6)


def studies_by_start(raw_wide: DataFrame, starts: tuple[str | None, ...] = (None,), k: int = 15) -> DataFrame:
    """Rank study figures and the long-short study of a wide feed, over the months from each start date on.

    Signals still use the returns before a start; None stands for the whole
    history. A row for each universe and start with a month in which all
    sectors have a signal. All starts run in one plan: a universe from one start
    on is treated as a universe of its own.
    """
    begins = F.explode(F.array(*[F.lit(s).cast("date") for s in starts])).alias("start")

    def from_start(df: DataFrame) -> DataFrame:
        rows = df.select("*", begins).where(F.col("start").isNull() | (F.col("period") >= F.col("start")))
        return rows.withColumn("universe_id", F.struct("universe_id", "start")).drop("start")

    signals = from_start(sector_signals(ingest.sector_panel(raw_wide)))
    matrix = rank_matrix(signals)
    stats = best_worst_halves(asset_rank_stats(matrix, U, "asset", "asset_ord"), U, "avg_rank", "asset_ord")
    ranks = stats.groupBy("universe_id").agg(
        F.max("n_months").alias("n_months"),
        F.avg("rank_vol").alias("mean_rank_vol"),
        F.avg(F.when(F.col("in_best"), F.col("avg_rank"))).alias("best_mean_rank"),
        F.avg(F.when(F.col("in_worst"), F.col("avg_rank"))).alias("worst_mean_rank"),
    )
    study = spread_study(topk_series(signals, k), from_start(ingest.sector_factor_series(raw_wide)), 6)
    figures = ("mean", "sharpe_annual", "alpha", "beta", "se_alpha", "se_beta", "hac_se_alpha", "hac_se_beta")
    return ranks.join(study, "universe_id", "left").select(
        "universe_id.universe_id", "universe_id.start", "n_months", "mean_rank_vol", "best_mean_rank", "worst_mean_rank",
        "first_period", "last_period", F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"), *figures,
    )


def csv_study(spark: SparkSession, folder: str, starts: tuple[str | None, ...] = (None,)) -> DataFrame:
    """The rank study and the long-short study straight from wide CSV files (see ``read_wide_files``)."""
    return studies_by_start(read_wide_files(spark, folder), starts)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sector_returns_wide")


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_signals(ingest.sector_panel(_raw(spark, data_dir)))


def _factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.sector_factor_series(_raw(spark, data_dir))


def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_matrix(_signals(spark, data_dir))


def _stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_study(_raw(spark, data_dir))


# ---------------------------------------------------- leg studies and spread


def sector_leg_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly winner (rank >= 16) and loser (rank <= 15) returns in excess of rf."""
    legs = threshold_leg_returns(_signals(spark, data_dir), "first")
    rf = _factors(spark, data_dir).select("universe_id", "period", "rf")
    return legs.join(rf, ["universe_id", "period"], "left").select(
        "universe_id",
        "period",
        "winner",
        "loser",
        "rf",
        (F.col("winner") - F.col("rf")).alias("winner_excess"),
        (F.col("loser") - F.col("rf")).alias("loser_excess"),
    )


def _leg_study(spark: SparkSession, data_dir: str, leg: str) -> DataFrame:
    ex = sector_leg_excess_returns(spark, data_dir)
    s = sharpe_stats(ex, U, f"{leg}_excess")
    return s.select(
        "universe_id",
        F.col("n").alias("n_months"),
        F.col("mean").alias("mean_excess"),
        F.col("sd").alias("sd_excess"),
        "sharpe",
        "sharpe_annual",
    )


def winner_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess return statistics and Sharpe ratio of the winner portfolio per sector universe."""
    return _leg_study(spark, data_dir, "winner")


def loser_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess return statistics and Sharpe ratio of the loser portfolio per sector universe."""
    return _leg_study(spark, data_dir, "loser")


def sector_leg_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg membership of every sector with a signal under the three leg rules.

    The top/bottom rule has rows only in months with 30 signals or more.
    """
    sig = _signals(spark, data_dir).where(F.col("signal").isNotNull())
    first = threshold_legs(rank_one(sig, "first", U, "asset_ord"))
    average = threshold_legs(rank_one(sig, "average", U, "asset_ord"))
    topk = top_bottom_k(sig, 15, U, "asset_ord", carry=())
    key = ["universe_id", "period", "asset"]
    broad = topk.select("universe_id", "period").distinct()  # months with enough signals for both legs
    topk_rows = sig.select(*key, "asset_ord").join(broad, ["universe_id", "period"], "left_semi").join(
        topk.select("universe_id", "period", "asset_ord", "is_winner", "is_loser"), ["universe_id", "period", "asset_ord"], "left"
    )

    def rows(df: DataFrame, method: str) -> DataFrame:
        return df.select(
            *key,
            F.lit(method).alias("method"),
            F.coalesce("is_winner", F.lit(False)).alias("is_winner"),
            F.coalesce("is_loser", F.lit(False)).alias("is_loser"),
        )

    return rows(first, "rank_first").unionByName(rows(average, "rank_average")).unionByName(rows(topk_rows, "top_bottom_k"))


def sector_long_short_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top-15 minus bottom-15 spread of each thirty-sector universe."""
    return topk_series(_signals(spark, data_dir))


def sector_long_short_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, Sharpe ratio and market regression of the sector spread per universe."""
    return spread_study_of_feed(_raw(spark, data_dir))


def unfunded_wealth_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebased wealth of winner, loser, unfunded long-short and market per sector universe."""
    months = topk_series(_signals(spark, data_dir)).join(
        _factors(spark, data_dir).select("universe_id", "period", "rf", "mkt_rf"), ["universe_id", "period"]
    )
    s = to_long_series(
        months,
        ["universe_id", "period"],
        {"winner": "winner", "loser": "loser", "long_short": "spread", "market": F.col("mkt_rf") + F.col("rf")},
    )
    return wealth_curves(s).select("universe_id", "strategy", "period", "ret", "wealth", "rebased")


def sector_wealth_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of each sector universe's rebased wealth curves (winner, loser, unfunded long-short, market)."""
    return max_drawdown(unfunded_wealth_study(spark, data_dir)).select(
        "universe_id", "strategy", "max_drawdown", "peak_period", "peak_wealth", "trough_period", "trough_wealth", "recovery_period"
    )


# ------------------------------------------------------------- crash search


def _year_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept sector month with its average-rank spread and market excess return."""
    kept = _factors(spark, data_dir).select("universe_id", "period", "mkt_rf")
    return month_spreads(_signals(spark, data_dir), kept, "average")


def _year_runs(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    months = _year_spreads(spark, data_dir).where(F.year("period") == year)
    return flag_worst(yearly_runs(months, 3, U, "spread"), 3, U)


def year_report(spark: SparkSession, data_dir: str, year: int = 2009) -> DataFrame:
    """Each kept month of a year with spread, market return, rolling sum and the worst run flagged."""
    return _year_runs(spark, data_dir, year).select("universe_id", "period", "spread", "mkt_rf", "rolling_sum", "in_worst")


def crash_study(spark: SparkSession, data_dir: str, year: int = 2009) -> DataFrame:
    """The worst three consecutive spread months of a year per sector universe, with the market."""
    return _year_runs(spark, data_dir, year).where("in_worst").select(
        "universe_id", "period", "spread", "mkt_rf", "window_sum", "window_end"
    )


def crash_scan_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worst three-month run of the sector spread in every calendar year.

    ``market_sum`` adds the market excess returns of the same three rows.
    """
    runs = yearly_runs(_year_spreads(spark, data_dir), 3, U, "spread")
    frame = Window.partitionBy("universe_id", "year").orderBy("period").rowsBetween(-2, 0)
    runs = runs.withColumn("_mkt3", F.when(F.count("mkt_rf").over(frame) == 3, F.sum("mkt_rf").over(frame)))
    best = runs.where(F.col("rolling_sum").isNotNull()).groupBy("universe_id", "year").agg(
        F.min(F.struct("rolling_sum", "period", "_mkt3")).alias("w")
    )
    return best.select(
        "universe_id",
        F.col("year").cast("int").alias("year"),
        F.col("w.period").alias("window_end"),
        F.col("w.rolling_sum").alias("window_sum"),
        F.col("w._mkt3").alias("market_sum"),
    )


# ------------------------------------------------------------ rank stability


def rank_stability_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: average rank, rank volatility, long frequency and best/worst half."""
    return _stability(spark, data_dir).select(
        "universe_id", "asset", "asset_ord", "n_months", "avg_rank", "rank_vol", "long_freq", "in_best", "in_worst"
    )


def sector_rank_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector universe: the mean over its sectors of how much their rank moves from month to month."""
    return mean_rank_volatility(_stability(spark, data_dir), U)


def complete_signal_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sector's return and signal over the months where all sectors have a signal."""
    return complete_months(_signals(spark, data_dir), U).select("universe_id", "period", "asset", "asset_ord", "ret", "signal")


def sector_rank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-tie rank and top-half flag of every sector in every complete month."""
    return _matrix(spark, data_dir).select("universe_id", "period", "asset", "signal", "rank_min", "is_long")


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors changing half each complete month (all of them in the first)."""
    return turnover(_matrix(spark, data_dir), U, "asset").select("universe_id", "period", "switches")


def _universe_n(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("universe_id").agg(F.max("n_assets").alias("n_assets"))


def turnover_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly turnover with and without the first month, and as a share of the universe."""
    m = _matrix(spark, data_dir)
    return summarize_turnover(turnover(m, U, "asset"), _universe_n(m), U).select(
        "universe_id", "n_months", "mean_switches", "mean_switches_skip_first", "pct_universe"
    )


def turnover_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly turnover beside the universe's overall mean."""
    m = turnover(_matrix(spark, data_dir), U, "asset")
    mean = m.groupBy("universe_id").agg(F.avg("switches").alias("mean_switches"))
    return m.join(mean, "universe_id").select("universe_id", "period", "switches", "mean_switches")


def half_mean_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average rank of the best-half and of the worst-half sectors."""
    return halves_mean_rank(_stability(spark, data_dir), U).select("universe_id", "half", "n_assets", "mean_avg_rank")


def asset_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors ordered by average rank, rank volatility (ascending) and long frequency (descending)."""
    board = leaderboard(_stability(spark, data_dir), {"avg_rank": True, "rank_vol": True, "long_freq": False}, U)
    return board.select("universe_id", "metric", "asset", "value", "position")


def head_periods(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five complete months of each universe with every sector's signal."""
    c = complete_months(_signals(spark, data_dir), U)
    return first_months(c, n, U).select("universe_id", "period", "asset", "signal")


def rank_history(spark: SparkSession, data_dir: str, asset: str = "autos", threshold: int = 17) -> DataFrame:
    """One sector's rank over time beside a fixed threshold (ranked among all sectors first)."""
    m = _matrix(spark, data_dir).where(F.col("asset") == asset)
    return m.select(
        "universe_id",
        "period",
        "asset",
        "rank_min",
        F.lit(threshold).alias("threshold"),
        (F.col("rank_min") > threshold).alias("above"),
    )


def long_ratio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's share of months in the top half beside a one-half baseline."""
    return _stability(spark, data_dir).select(
        "universe_id",
        "asset",
        "long_freq",
        F.lit(0.5).alias("baseline"),
        "in_best",
        (F.col("long_freq") > 0.5).alias("above_baseline"),
    )


def rank_history_groups(spark: SparkSession, data_dir: str, size: int = 2) -> DataFrame:
    """Rank histories with each sector's long-frequency position and its group of ``size``."""
    m = _matrix(spark, data_dir)
    board = leaderboard(rank_stability(m), {"long_freq": False}, U).select("universe_id", "asset", "position")
    return m.join(board, ["universe_id", "asset"]).select(
        "universe_id",
        "period",
        "asset",
        "rank_min",
        "position",
        (F.floor((F.col("position") - 1) / size) + 1).cast("int").alias("grp"),
    )


# ------------------------------------------------------------------ exports


def _pivot(df: DataFrame, value: str, assets: list[str], cast: str) -> DataFrame:
    wide = df.groupBy("universe_id", "period").pivot("asset", assets).agg(F.first(value))
    return wide.select("universe_id", "period", *[F.col(a).cast(cast).alias(a) for a in assets])


def export_signal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal matrix per universe: a row per complete month, a column per sector in source order."""
    raw = _raw(spark, data_dir)
    c = complete_months(sector_signals(ingest.sector_panel(raw)), U)
    return _pivot(c, "signal", asset_columns(raw), "double")


def export_rank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-tie rank matrix per universe: a row per complete month, an integer per sector."""
    raw = _raw(spark, data_dir)
    m = rank_matrix(sector_signals(ingest.sector_panel(raw)))
    return _pivot(m, "rank_min", asset_columns(raw), "int")


def write_rank_study_files(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the signal matrix, the rank matrix and the average rank per sector as CSV.

    Each matrix is one header-carrying file set per universe, ordered by month.
    """
    write_csv_by_universe(export_signal_matrix(spark, data_dir), f"{out_dir}/signal_matrix")
    write_csv_by_universe(export_rank_matrix(spark, data_dir), f"{out_dir}/rank_matrix")
    avg = rank_stability_study(spark, data_dir).select("universe_id", "asset", "asset_ord", "avg_rank")
    write_csv(avg, f"{out_dir}/average_rank", ("universe_id", "asset_ord"))


def sector_rank_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector universe month: rank correlation of the sector signals with the previous month's.

    A value near 1 means the industry momentum ordering carries over from one
    month to the next, so the top and bottom halves change little.
    """
    return rank_persistence(_signals(spark, data_dir), U, "asset").select("universe_id", "period", "n_pairs", "rank_corr")
