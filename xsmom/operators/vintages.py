"""Returns as they were known at a past date.

A cell of the panel is loaded once or several times, and each load holds until
a later one replaces it. Portfolios of a month are traded on a fixed day of it,
so what matters of a load is the first month whose trading day came after it.
Loads are reduced to the last one of each such month, so a cell holds at most
one value for each month, however often it was loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xsmom.functions.parsing import month_is_valid, parse_month, strict_percent_value, strip_text
from xsmom.operators.panel import dealt, with_next_period

# Loads that arrive before midnight (UTC) on this day of a month are known when it trades.
TRADING_DAY = 8


def first_month_known(loaded_at: Column | str, trading_day: int = TRADING_DAY) -> Column:
    """The first month (its first day) whose trading day begins after a load."""
    at = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    before = at - F.make_dt_interval(F.lit(trading_day - 1))
    return F.add_months(F.trunc(before, "month"), 1)


def return_versions(raw: DataFrame, trading_day: int = TRADING_DAY) -> DataFrame:
    """The clean stock panel with each cell's ``versions``: (known_from, ret), earliest first.

    ``ret`` is today's value. A version holds from the month ``known_from`` until
    that of the next one. Of several loads the latest wins, then the greatest text.
    Loads are shuffled by asset once; cells and an asset's history are then in place.
    """
    cell = ("universe_id", "asset_id", "label")
    rows = dealt(raw.select("universe_id", "asset_id", "mdate", "ret", "loaded_at"), "universe_id", "asset_id")
    loads = rows.select("universe_id", "asset_id", strip_text("mdate").alias("label"), "ret", "loaded_at").where(month_is_valid("label"))
    last = loads.groupBy(*cell, first_month_known("loaded_at", trading_day).alias("known_from")).agg(F.max(F.struct("loaded_at", "ret")).alias("win"))
    value = strict_percent_value(F.col("win.ret")).alias("ret")
    cells = last.groupBy(*cell).agg(F.max("win").alias("win"), F.array_sort(F.collect_list(F.struct("known_from", value))).alias("versions"))
    return cells.select("universe_id", "asset_id", parse_month("label").alias("period"), value, "versions")


def value_known(versions: Column, month: Column) -> Column:
    """The value that held on the trading day of ``month``, NULL before the first load."""
    return F.array_max(F.filter(versions, lambda v: v["known_from"] <= month))["ret"]


def known_signals(cells: DataFrame, calendar: DataFrame, lookback: int = 12, by: Sequence[str] = ("universe_id",), asset: str = "asset_id") -> DataFrame:
    """For each month the assets' mean return over the ``lookback`` months before it, as known on its trading day.

    ``cells`` come from ``return_versions`` with their ``period_idx``. All of
    those months must have a known value; the asset needs none in the month
    itself. Output: the keys, ``period``, ``signal`` and today's ``ret`` of the month.

    The signal of a month is formed at the asset's row of the month before. Most
    cells have one value, known in time; only the others carry their versions
    through the window.
    """
    cells = with_next_period(cells, calendar, by)
    steady = (F.size("versions") == 1) & (F.col("versions")[0]["known_from"] <= F.add_months("period", 1))
    order = Window.partitionBy(*by, asset).orderBy("period_idx")
    frame = order.rangeBetween(1 - lookback, 0)
    rows = (
        cells.withColumn("_steady", F.when(steady, F.col("ret")))
        .withColumn("_n", F.count("_steady").over(frame))
        .withColumn("_sum", F.sum("_steady").over(frame))
        .withColumn("_others", F.collect_list(F.when(~steady, F.col("versions"))).over(frame))
        .withColumn("_next_ret", F.first("ret").over(order.rangeBetween(1, 1)))
    )
    known = F.filter(F.transform("_others", lambda v: value_known(v, F.col("next_period"))), lambda x: x.isNotNull())
    total = F.aggregate(known, F.coalesce("_sum", F.lit(0.0)), lambda a, x: a + x)
    return (
        rows.where(F.col("next_period").isNotNull() & (F.col("_n") + F.size("_others") >= lookback))
        .withColumn("signal", F.when(F.col("_n") + F.size(known) == lookback, total / lookback))
        .where(F.col("signal").isNotNull())
        .select(*by, asset, F.col("next_period").alias("period"), "signal", F.col("_next_ret").alias("ret"))
    )


def value_history(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every value each cell of the corrected panel has had, from ``valid_from`` until ``valid_to`` (NULL: still).

    The latest load of a cell holds until a later one, or for good until its
    first correction; from then on only corrections count. At one moment the
    greatest text wins among loads and the greatest id among corrections.
    A load or correction that changes nothing starts no new span, and a deleted
    cell has none until it returns.
    """
    cell = ("universe_id", "asset_id", "label")
    label = strip_text("mdate").alias("label")
    loads = raw.select("universe_id", "asset_id", label, F.col("loaded_at").alias("at"), F.lit(0).cast("bigint").alias("fix"), "ret", F.lit(True).alias("there"))
    fixes = corrections.select(
        "universe_id", "asset_id", label, F.col("revised_at").alias("at"), F.col("correction_id").alias("fix"), "ret", (F.col("op") == "upsert").alias("there")
    )
    events = loads.withColumn("fixed", F.lit(False)).unionByName(fixes.withColumn("fixed", F.lit(True))).where(month_is_valid("label") & F.col("at").isNotNull())
    order = Window.partitionBy(*cell).orderBy("at", "fixed", "fix", "ret")
    past = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = ~F.lead("at").over(order).eqNullSafe(F.col("at"))
    states = events.withColumn("holds", last & (F.col("fixed") == F.max("fixed").over(past))).where("holds")
    states = states.withColumn("ret", F.when(F.col("there"), strict_percent_value("ret")))
    time = Window.partitionBy(*cell).orderBy("at")
    same = F.col("there").eqNullSafe(F.lag("there", 1, False).over(time)) & F.col("ret").eqNullSafe(F.lag("ret").over(time))
    spans = states.withColumn("same", same).where("not same").withColumn("valid_to", F.lead("at").over(time)).where("there")
    return spans.select("universe_id", "asset_id", parse_month("label").alias("period"), "ret", F.col("at").alias("valid_from"), "valid_to")
