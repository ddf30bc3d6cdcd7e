"""Ranking assets within a month and forming winner and loser legs.

Signals are compared after rounding (``tie_digits``, 12 places by default), so
that values equal in exact arithmetic but apart in the last bit tie. Three tie
conventions exist:

* ``rank_min``: tied assets share the lowest rank of their run;
* ``rank_first``: ties broken by the asset order, a permutation 1..n;
* ``rank_average``: tied assets share the mean of the ranks they span.

Legs are picked where a month's cells are together: a month holds one row for
each asset of its universe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from xsmom.operators.panel import dealt
from xsmom.sources.tables import stored


def rounded(col: str = "signal", tie_digits: int | None = 12) -> Column:
    """The signal as compared for ranking."""
    return F.round(F.col(col), tie_digits) if tie_digits is not None else F.col(col)


def _placed(df: DataFrame, part: WindowSpec, s: str, order: str, top: str, bottom: str) -> DataFrame:
    """``df`` with the place of each row in its ``part`` by ``s`` from either end (from 1), ties in the order of ``order`` both times.

    One sort gives both places: above a row are those that are neither below it
    nor equal, and of its equals those before it come first from either end.
    Places of rows without ``s`` have no meaning.
    """
    key = F.col(s).asc_nulls_last()
    equal = part.orderBy(key)
    upto = F.count(s).over(equal.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    whole = F.count(s).over(equal.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    df = df.withColumn(bottom, F.row_number().over(part.orderBy(key, F.col(order))))
    return df.withColumn(top, (whole - upto + F.col(bottom) - F.rank().over(equal) + 1).cast("int"))


def rank_signals(
    signals: DataFrame,
    by: Sequence[str] = ("universe_id",),
    order: str = "asset_id",
    col: str = "signal",
    tie_digits: int | None = 12,
) -> DataFrame:
    """Ascending ranks of the defined signals of each month in all three conventions.

    Adds ``rank_min``, ``rank_first``, ``rank_average`` and ``n``; cells with a
    NULL signal are dropped (they take no rank and join no leg).
    """
    s = signals.where(F.col(col).isNotNull()).withColumn("_s", rounded(col, tie_digits))
    part = Window.partitionBy(*by, "period")
    w = part.orderBy("_s")
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        s.withColumn("rank_first", F.row_number().over(part.orderBy("_s", order)).cast("int"))  # its sort serves the others
        .withColumn("rank_min", F.rank().over(w).cast("int"))
        .withColumn("rank_average", (F.col("rank_min") + F.count(F.lit(1)).over(upto)) / 2.0)
        .withColumn("n", F.count(F.lit(1)).over(part).cast("int"))
        .select(*signals.columns, "rank_min", "rank_first", "rank_average", "n")
    )


# Largest cross-section ranked by one window task; bigger ones are split.
RANK_ROWS_PER_TASK = 2_000_000
# Largest number of value ranges a cross-section is split into.
MAX_RANK_RANGES = 512


def has_large_months(signals: DataFrame, by: Sequence[str] = ("universe_id",), rows_per_task: int = RANK_ROWS_PER_TASK) -> bool:
    """Whether a month holds more rows than one task should rank."""
    return not signals.groupBy(*by, "period").count().where(F.col("count") > rows_per_task).isEmpty()


def rank_signals_split(
    signals: DataFrame,
    by: Sequence[str] = ("universe_id",),
    order: str = "asset_id",
    col: str = "signal",
    tie_digits: int | None = 12,
    rows_per_task: int = RANK_ROWS_PER_TASK,
) -> DataFrame:
    """``rank_signals`` for cross-sections of any size, exactly.

    A month with more than ``rows_per_task`` defined signals is cut into value
    ranges at approximate quantiles of its signal. Equal signals always fall
    in the same range, so every rank within a range is the range's local rank
    plus the number of signals in all lower ranges. The ranges are ranked by
    separate window tasks, so no cross-section is sorted in a single task.
    Months below the budget form a single range. The signals are stored first,
    and where no month is above the budget, they rank as usual. The
    per-month tables joined back (cut points, range offsets) hold at most a
    few hundred rows per month; adaptive execution broadcasts them when small
    and splits a skewed month's join partition otherwise.
    """
    month = [*by, "period"]
    defined = stored(signals.where(F.col(col).isNotNull()), "signals")
    if not has_large_months(defined, by, rows_per_task):
        return rank_signals(dealt(defined, *month), by, order, col, tie_digits)
    s = defined.withColumn("_s", rounded(col, tie_digits))
    sizes = s.groupBy(*month).agg(F.count(F.lit(1)).alias("n"))
    big = sizes.where(F.col("n") > rows_per_task)
    fractions = [i / MAX_RANK_RANGES for i in range(1, MAX_RANK_RANGES)]
    cuts = (
        s.select(*month, "_s")
        .join(big.select(*month), month, "left_semi")
        .groupBy(*month)
        .agg(F.percentile_approx("_s", fractions, 10 * MAX_RANK_RANGES).alias("_cuts"))
        .select(*month, F.array_distinct("_cuts").alias("_cuts"))
    )
    cut_at = s.join(cuts, month, "left")
    bucket = F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col("_s"))), F.lit(0))
    b = cut_at.withColumn("_b", bucket).drop("_cuts")
    counts = b.groupBy(*month, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy(*month).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *month,
        "_b",
        F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_off"),
        F.sum("_nb").over(Window.partitionBy(*month)).alias("_n"),
    )
    ranged = b.join(offsets, [*month, "_b"], "inner")
    part = Window.partitionBy(*month, "_b")
    w = part.orderBy("_s")
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("rank_min", (F.rank().over(w) + F.col("_off")).cast("int"))
        .withColumn("rank_first", (F.row_number().over(part.orderBy("_s", order)) + F.col("_off")).cast("int"))
        .withColumn("rank_average", (F.col("rank_min") + F.count(F.lit(1)).over(upto) + F.col("_off")) / 2.0)
        .withColumn("n", F.col("_n").cast("int"))
        .drop("_s", "_b", "_off", "_n")
    )


def rank_one(
    signals: DataFrame,
    method: str,
    by: Sequence[str] = ("universe_id",),
    order: str = "asset_id",
    col: str = "signal",
    tie_digits: int | None = 12,
    out: str = "rank",
) -> DataFrame:
    """One ascending rank (``min``, ``first`` or ``average``) of the defined signals."""
    s = dealt(signals.where(F.col(col).isNotNull()), *by, "period").withColumn("_s", rounded(col, tie_digits))
    part = Window.partitionBy(*by, "period")
    if method == "first":
        r = F.row_number().over(part.orderBy("_s", order)).cast("double")
    elif method == "min":
        r = F.rank().over(part.orderBy("_s")).cast("double")
    elif method == "average":
        w = part.orderBy("_s")
        r = (F.rank().over(w) + F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))) / 2.0
    else:
        raise ValueError(f"unknown rank method {method!r}")
    return s.withColumn(out, r).drop("_s")


def threshold_legs(ranked: DataFrame, loser_max: float = 15, winner_min: float = 16, rank: str = "rank") -> DataFrame:
    """Winner and loser flags by fixed rank thresholds; an unranked asset is in neither.

    With average ranks a value such as 15.5 lies between the thresholds and
    joins neither leg.
    """
    r = F.col(rank)
    return ranked.withColumn("is_winner", F.coalesce(r >= winner_min, F.lit(False))).withColumn(
        "is_loser", F.coalesce(r <= loser_max, F.lit(False))
    )


def flag_top_half(ranked: DataFrame, n_col: str = "n_assets", rank: str = "rank_min") -> DataFrame:
    """``is_long`` when the rank is above half the universe (rank > N div 2)."""
    return ranked.withColumn("is_long", F.col(rank) > F.floor(F.col(n_col) / 2))


def top_bottom_k(
    signals: DataFrame,
    k: int = 15,
    by: Sequence[str] = ("universe_id",),
    order: str = "asset_id",
    col: str = "signal",
    tie_digits: int | None = 12,
    min_signals: int | None = None,
    carry: Sequence[str] = ("ret",),
) -> DataFrame:
    """The k largest and the k smallest signals of each month, chosen separately.

    Ties at the cut prefer the smaller ``order`` value in both legs, so one
    asset can be in both. Only months with at least ``min_signals`` (2k by
    default) defined signals count. Returns one row per (group, month, asset)
    in either leg with ``is_winner``, ``is_loser``, the signal and ``carry``.

    Every cell is shuffled by month once and sorted once where it then is.
    """
    need = 2 * k if min_signals is None else min_signals
    s = signals.where(F.col(col).isNotNull()).select(*by, "period", order, col, *carry, rounded(col, tie_digits).alias("_s"))
    part = Window.partitionBy(*by, "period")
    placed = _placed(dealt(s, *by, "period"), part, "_s", order, "_top", "_bottom").withColumn("_n", F.count(F.lit(1)).over(part))
    legs = placed.withColumns({"is_winner": F.col("_top") <= k, "is_loser": F.col("_bottom") <= k})
    return legs.where((F.col("_n") >= need) & (F.col("is_winner") | F.col("is_loser"))).drop("_s", "_n", "_top", "_bottom")


def leg_positions(
    cells: DataFrame,
    signals: dict[int, str],
    carry: Sequence[str],
    by: Sequence[str] = ("universe_id",),
    order: str = "asset_id",
    name: str = "lookback",
    tie_digits: int | None = 12,
) -> DataFrame:
    """Where each asset stands in its month under several signals at once, from either end.

    ``signals`` maps a value of ``name`` to a signal column. Returns a row per
    cell and defined signal with ``from_top`` and ``from_bottom`` (from 1, ties
    as in ``top_bottom_k``) and ``n_signals``, the month's defined signals.

    Every cell is shuffled once, with all its signals and ``carry``, and sorted
    by each signal once where it then is. The rows of the signals exist only after
    the shuffle, so grouping them by month and ``name`` needs no other one.
    """
    part = Window.partitionBy(*by, "period")
    out = cells.select(*by, "period", order, *carry, *[rounded(c, tie_digits).alias(f"_s{v}") for v, c in signals.items()])
    for v in signals:
        out = _placed(out, part, f"_s{v}", order, f"_top{v}", f"_bottom{v}")
    out = out.withColumns({f"_n{v}": F.count(f"_s{v}").over(part) for v in signals})
    items = [
        F.when(
            F.col(f"_s{v}").isNotNull(),
            F.struct(F.lit(v).alias(name), F.col(f"_top{v}").alias("from_top"), F.col(f"_bottom{v}").alias("from_bottom"), F.col(f"_n{v}").alias("n_signals")),
        )
        for v in signals
    ]
    return out.select(*by, "period", order, *carry, F.inline(F.array(*items))).where(F.col(name).isNotNull())
