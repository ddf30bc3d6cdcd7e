"""Operators on the long return panel: calendars, trailing signals, lags, breadth.

The panel has one row per (group, asset, month). Windows through time are
partitioned by (group, asset), so a task holds at most one asset's history
(bounded by the number of months). Windows across a month are partitioned by
(group, month).

A group's months are numbered by ``period_idx`` (1, 2, ... in time order). A
month absent for the whole group is skipped by the numbering, so trailing
windows count the group's months rather than calendar months: a missing month
is bridged, while a missing cell of one asset voids that asset's windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_calendar(panel: DataFrame, by: Sequence[str] = ("universe_id",)) -> DataFrame:
    """The distinct months of each group, numbered from 1 in time order.

    A group has at most one row per calendar month, so the numbering window
    holds a bounded amount of data however many assets the group has.
    """
    months = panel.select(*by, "period").distinct()
    return months.withColumn("period_idx", F.row_number().over(Window.partitionBy(*by).orderBy("period")))


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each ``keys`` together, in as many tasks as the session has shuffle partitions.

    Left to itself, adaptive execution merges partitions by their compressed
    size. Return cells compress so well that such a task would hold gigabytes
    once it sorts them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_period_idx(
    panel: DataFrame,
    by: Sequence[str] = ("universe_id",),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Attach ``period_idx`` from the group calendar (see ``group_calendar``).

    A calendar computed more cheaply elsewhere (for example from distinct raw
    month labels) may be passed in; it must number the panel's own months.

    Months mostly follow each other without a gap, and then the number rises
    with the calendar month. So a group's calendar is a few such runs, and goes
    to all executors as one row, while the panel stays where it is.
    """
    if "period_idx" in panel.columns:
        return panel
    cal = calendar if calendar is not None else group_calendar(panel, by)
    if not by or set(cal.columns) != {*by, "period", "period_idx"}:
        return panel.join(cal, [*by, "period"])
    month = F.year("period") * 12 + F.month("period")
    runs = cal.groupBy(*by, (month - F.col("period_idx")).alias("ahead")).agg(F.min(month).alias("start"))
    runs = runs.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("start", "ahead"))).alias("_runs"))
    last = F.element_at(F.filter("_runs", lambda run: run["start"] <= month), -1)
    ahead = F.when(F.size("_runs") == 1, F.col("_runs")[0]["ahead"]).otherwise(last["ahead"])
    return panel.join(F.broadcast(runs), list(by)).withColumn("period_idx", month - ahead).drop("_runs")


def with_next_period(panel: DataFrame, calendar: DataFrame, by: Sequence[str] = ("universe_id",)) -> DataFrame:
    """Attach ``next_period``, the group's month after that of the cell; NULL in its last month and without a calendar.

    As in ``with_period_idx``, a group's calendar goes to all executors as a few
    runs of months, and the panel stays where it is.
    """
    month = F.year("period") * 12 + F.month("period") - 1
    runs = calendar.groupBy(*by, (month - F.col("period_idx")).alias("ahead")).agg(F.min("period_idx").alias("start"), F.max("period_idx").alias("end"))
    runs = runs.groupBy(*by).agg(F.collect_list(F.struct("start", "end", "ahead")).alias("_runs"))
    idx = F.col("period_idx") + 1
    run = F.get(F.filter("_runs", lambda r: (r["start"] <= idx) & (idx <= r["end"])), F.lit(0))
    next_month = idx + run["ahead"]
    date = F.make_date(F.floor(next_month / 12).cast("int"), (next_month % 12 + 1).cast("int"), F.lit(1))
    return panel.join(F.broadcast(runs), list(by), "left").withColumn("next_period", date).drop("_runs")


def trailing_mean(
    panel: DataFrame,
    lookback: int = 12,
    by: Sequence[str] = ("universe_id",),
    asset: str = "asset_id",
    value: str = "ret",
    out: str = "signal",
) -> DataFrame:
    """The momentum signal: mean of an asset's returns over the previous ``lookback`` months.

    The frame covers ``period_idx`` i-lookback .. i-1 of the same asset, so the
    current month never enters. The signal is defined only when all of those
    cells exist with a non-NULL return, which a count over the same frame checks.
    """
    w = Window.partitionBy(*by, asset).orderBy("period_idx").rangeBetween(-lookback, -1)
    return panel.withColumn(out, F.when(F.count(value).over(w) == lookback, F.avg(value).over(w)))


def trailing_means(
    panel: DataFrame,
    lookbacks: Sequence[int],
    by: Sequence[str] = ("universe_id",),
    asset: str = "asset_id",
    value: str = "ret",
    prefix: str = "signal_",
) -> DataFrame:
    """Several trailing means at once; they share one shuffle and one sort."""
    out = panel
    for lb in sorted(set(lookbacks)):
        w = Window.partitionBy(*by, asset).orderBy("period_idx").rangeBetween(-lb, -1)
        out = out.withColumn(f"{prefix}{lb}", F.when(F.count(value).over(w) == lb, F.avg(value).over(w)))
    return out


def lag_periods(
    panel: DataFrame,
    col: str = "ret",
    n: int = 1,
    by: Sequence[str] = ("universe_id",),
    asset: str = "asset_id",
    out: str = "prev_ret",
) -> DataFrame:
    """The same asset's value ``n`` group months earlier, NULL when that cell is absent.

    A range frame on ``period_idx`` rather than a row lag, so a missing cell of
    the asset is not bridged.
    """
    w = Window.partitionBy(*by, asset).orderBy("period_idx").rangeBetween(-n, -n)
    return panel.withColumn(out, F.first(col).over(w))


def signal_breadth(signals: DataFrame, minimum: int = 30, by: Sequence[str] = ("universe_id",), col: str = "signal") -> DataFrame:
    """Per (group, month): the number of defined signals and whether it reaches ``minimum``."""
    return (
        signals.groupBy(*by, "period")
        .agg(F.count(col).alias("n_signals"))
        .withColumn("eligible", F.col("n_signals") >= minimum)
    )


def universe_size(panel: DataFrame, by: Sequence[str] = ("universe_id",), asset: str = "asset_id") -> DataFrame:
    """Assets per group and month (all cells and cells with a return) and per group overall."""
    monthly = panel.groupBy(*by, "period").agg(
        F.count_distinct(asset).alias("n_month"),
        F.count_distinct(F.when(F.col("ret").isNotNull(), F.col(asset))).alias("n_returns"),
    )
    overall = panel.groupBy(*by).agg(F.count_distinct(asset).alias("n_universe"))
    return monthly.join(overall, list(by), "inner")


def complete_months(signals: DataFrame, by: Sequence[str] = ("universe_id",), col: str = "signal") -> DataFrame:
    """Keep the months in which every asset of the month has a signal; drop the others whole.

    Uses a per-month aggregate joined back rather than a window, so a large
    cross-section is counted with map-side partial aggregation.
    """
    counts = signals.groupBy(*by, "period").agg(
        (F.count(F.lit(1)) == F.count(col)).alias("complete"), F.count(F.lit(1)).alias("n_assets")
    )
    keep = counts.where("complete").select(*by, "period", "n_assets")
    return signals.join(keep, [*by, "period"], "inner")


def since(df: DataFrame, start: str) -> DataFrame:
    """Months on or after a date (ISO text), applied after signals are computed."""
    return df.where(F.col("period") >= F.to_date(F.lit(start)))


def slice_year(df: DataFrame, year: int) -> DataFrame:
    """The months of one calendar year, as a half-open date range (prunes partitions)."""
    return df.where((F.col("period") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (F.col("period") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))


def head_periods(df: DataFrame, n: int = 5, by: Sequence[str] = ("universe_id",)) -> DataFrame:
    """Rows of the first ``n`` months of each group (all assets of those months)."""
    months = df.select(*by, "period").distinct()
    first = months.withColumn("_k", F.row_number().over(Window.partitionBy(*by).orderBy("period"))).where(F.col("_k") <= n)
    return df.join(first.select(*by, "period"), [*by, "period"], "left_semi")
