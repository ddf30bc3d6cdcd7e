"""Turning the raw feeds into clean tables.

Raw text is kept as delivered in the feeds, so ingestion decides three things
for every row: is the month readable, is the return readable, and which of
several loads of the same cell wins. The winning rule is a maximum over a total
order (latest load, then greatest text), so it is commutative and idempotent:
the result does not depend on row order, batch boundaries or replays.

Every grouping here is keyed by the asset, the cell or the month, so no single
universe has to sit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xsmom.functions.parsing import (
    month_is_valid,
    parse_month,
    percent_is_missing,
    percent_value,
    strict_percent_bad,
    strict_percent_value,
    strip_text,
)
from xsmom.operators.panel import dealt
from xsmom.sources.tables import asset_columns

CELL_KEY = ("universe_id", "asset_id", "period")
PANEL_COLUMNS = ("universe_id", "asset_id", "period", "ret", "loaded_at")


# ------------------------------------------------------------ stock feed


def parse_stock_rows(raw: DataFrame) -> DataFrame:
    """Raw stock rows with their month parsed and their return text judged."""
    return raw.select(
        "universe_id",
        "asset_id",
        "mdate",
        "ret",
        "loaded_at",
        parse_month("mdate").alias("period"),
        percent_is_missing("ret").alias("missing"),
        strict_percent_bad("ret").alias("bad_return"),
    )


def latest_loads(raw: DataFrame) -> DataFrame:
    """The winning load of each (universe, asset, month label), before any parsing.

    The winner is the maximum of (loaded_at, return text) per cell; struct
    comparison puts NULL lowest, so the latest load wins and ties go to the
    greatest text. Rows are shuffled by asset, which holds a few loads of each
    month at most, and windows over an asset's history find them in place. Few
    cells are loaded twice, so sorting the rows before the shuffle as well would
    save next to nothing. A trimmed valid label is exactly six digits, so
    grouping by the trimmed text equals grouping by the month it names.
    """
    best = F.max(F.struct("loaded_at", "ret")).alias("_win")
    return (
        dealt(raw.select("universe_id", "asset_id", "mdate", "ret", "loaded_at"), "universe_id", "asset_id")
        .groupBy("universe_id", "asset_id", strip_text("mdate").alias("label"))
        .agg(best)
        .select("universe_id", "asset_id", "label", "_win.loaded_at", "_win.ret")
    )


def clean_stock_panel(raw: DataFrame) -> DataFrame:
    """One parsed return per (universe, asset, month), the latest load winning.

    Rows with an unreadable month are left out. Among the loads of a cell the
    latest ``loaded_at`` wins and ties go to the greatest return text (NULL
    lowest). The winner's text is read with the strict percent rule; missing or
    unreadable text gives a NULL return, but the cell still exists. Parsing
    runs after the shuffle, on the winning loads only.
    """
    win = latest_loads(raw).where(month_is_valid("label"))
    return win.select(
        "universe_id",
        "asset_id",
        parse_month("label").alias("period"),
        strict_percent_value("ret").alias("ret"),
        "loaded_at",
    )


def stock_calendar(raw: DataFrame) -> DataFrame:
    """Each stock universe's months, numbered from 1, from the distinct month labels.

    Every raw row with a readable month makes a panel cell, so these are the
    panel's months. Labels are made distinct (a small table) before they are
    parsed and numbered.
    """
    labels = raw.select("universe_id", strip_text("mdate").alias("label")).distinct().where(month_is_valid("label"))
    months = labels.select("universe_id", parse_month("label").alias("period")).distinct()
    return number_periods(months)


def stock_quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row that cannot be used, with its reason, repeats included."""
    reason = F.when(~month_is_valid("mdate"), F.lit("bad_month")).when(strict_percent_bad("ret"), F.lit("bad_return"))
    return raw.select("universe_id", "asset_id", "mdate", "ret", "loaded_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def stock_load_counts(raw: DataFrame) -> DataFrame:
    """One row of load figures: rows read, rows with a usable month, rows quarantined."""
    good = month_is_valid("mdate")
    return raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(good).alias("rows_kept"),
        F.count_if(~good).alias("rows_bad_month"),
        F.count_if(good & strict_percent_bad("ret")).alias("rows_bad_return"),
        F.count_if(~good | strict_percent_bad("ret")).alias("rows_quarantined"),
    )


@dataclass(frozen=True)
class StockIngest:
    """The clean panel of a stock load with its quarantine and load figures."""

    panel: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def ingest_stock(raw: DataFrame) -> StockIngest:
    """Clean panel, quarantined rows and load figures of one raw stock feed."""
    return StockIngest(clean_stock_panel(raw), stock_quarantine(raw), stock_load_counts(raw))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Cells loaded more than once, telling exact repeats from conflicting texts.

    ``n_texts`` counts distinct return texts with NULL as one value of its own.
    """
    good = raw.where(month_is_valid("mdate")).select(
        "universe_id", "asset_id", parse_month("mdate").alias("period"), "ret"
    )
    per_text = good.groupBy(*CELL_KEY, "ret").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.groupBy(*CELL_KEY)
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_texts"))
        .where(F.col("n_rows") > 1)
        .select(*CELL_KEY, "n_rows", "n_texts", (F.col("n_texts") > 1).alias("conflicting"))
    )


def universe_quality(raw: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Per universe: raw rows, bad rows, missing returns and the cells kept."""
    good = month_is_valid("mdate")
    rows = raw.groupBy("universe_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~good).alias("bad_month_rows"),
        F.count_if(good & strict_percent_bad("ret")).alias("bad_return_rows"),
        F.count_if(good & percent_is_missing("ret")).alias("missing_rows"),
    )
    cells = (panel if panel is not None else clean_stock_panel(raw)).groupBy("universe_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("ret").isNull()).alias("null_cells"),
        F.count_distinct("asset_id").alias("assets"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    return rows.join(cells, "universe_id", "left").select(
        "universe_id",
        "raw_rows",
        "bad_month_rows",
        "bad_return_rows",
        "missing_rows",
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce("assets", F.lit(0)).cast("bigint").alias("assets"),
        "first_period",
        "last_period",
    )


# ----------------------------------------------------------- factor feed


def number_periods(df: DataFrame, by: tuple[str, ...] = ("universe_id",)) -> DataFrame:
    """Add ``period_idx``: the month's position among its group's months, from 1.

    ``df`` holds one row per (group, month), so a group's window holds at most
    one row per calendar month.
    """
    w = Window.partitionBy(*by).orderBy("period")
    return df.withColumn("period_idx", F.row_number().over(w))


def clean_factor_series(raw_factors: DataFrame, parser: str = "strict") -> DataFrame:
    """Risk-free and market excess returns, one row per (universe, month).

    The latest load wins; ties go to the greatest ``rf`` text, then the greatest
    ``mkt_rf`` text. Months absent from the feed are skipped by ``period_idx``.
    """
    good = raw_factors.where(month_is_valid("mdate")).select(
        "universe_id", parse_month("mdate").alias("period"), "loaded_at", "rf", "mkt_rf"
    )
    win = good.groupBy("universe_id", "period").agg(F.max(F.struct("loaded_at", "rf", "mkt_rf")).alias("w"))
    series = win.select(
        "universe_id",
        "period",
        percent_value(F.col("w.rf"), parser).alias("rf"),
        percent_value(F.col("w.mkt_rf"), parser).alias("mkt_rf"),
    )
    return number_periods(series).select("universe_id", "period", "period_idx", "rf", "mkt_rf")


def factor_quarantine(raw_factors: DataFrame) -> DataFrame:
    """Factor rows whose month cannot be read."""
    return raw_factors.where(~month_is_valid("mdate")).withColumn("reason", F.lit("bad_month"))


# ------------------------------------------------------ wide sector feed


def _wide_months(raw_wide: DataFrame) -> DataFrame:
    """Per (universe, month): the winning raw row and whether the latest loads conflict.

    Exact repeats collapse first in a hash aggregate that runs map-side; the
    distinct versions of a month are then compared in a window over that
    month. The month conflicts when more than one distinct row carries the
    latest load time (a missing load time counts as the earliest). For a
    conflicting month the row with the greatest month label is reported.
    """
    cols = raw_wide.columns
    versions = raw_wide.where(month_is_valid("mdate")).select(*cols, parse_month("mdate").alias("period")).distinct()
    month = Window.partitionBy("universe_id", "period")
    latest = versions.withColumn("_latest", F.max("loaded_at").over(month)).where(
        F.col("loaded_at").eqNullSafe(F.col("_latest"))
    )
    ranked = latest.withColumn("_n", F.count(F.lit(1)).over(month)).withColumn(
        "_k", F.row_number().over(month.orderBy(F.col("mdate").desc()))
    )
    return ranked.where(F.col("_k") == 1).select(
        "universe_id",
        "period",
        F.struct(*cols).alias("row"),
        (F.col("_n") > 1).alias("conflict"),
    )


def sector_kept_months(raw_wide: DataFrame) -> DataFrame:
    """The kept wide rows: one per (universe, month), conflicts dropped, numbered.

    Columns: universe_id, period, period_idx, then the raw row's columns other
    than the universe.

    Universes are dealt out to all tasks: their rows are unpivoted and sorted
    where they are numbered, and then take many times the space.
    """
    months = _wide_months(raw_wide).where(~F.col("conflict"))
    inner = [c for c in raw_wide.columns if c != "universe_id"]
    kept = months.select("universe_id", "period", *[F.col(f"row.{c}").alias(c) for c in inner])
    return number_periods(dealt(kept, "universe_id"))


def unpivot_sectors(kept: DataFrame, assets: list[str], parser: str = "strict") -> DataFrame:
    """Long panel of kept wide rows: one row per month and asset column.

    ``asset_ord`` is the column's position in the table, from 1; every cell
    becomes a row, missing ones included.
    """
    cells = F.array(*[F.struct(F.lit(a).alias("asset"), F.lit(i + 1).alias("asset_ord"), F.col(a).alias("text")) for i, a in enumerate(assets)])
    return kept.select("universe_id", "period", "period_idx", F.inline(cells)).select(
        "universe_id",
        "period",
        "period_idx",
        "asset",
        "asset_ord",
        percent_value("text", parser).alias("ret"),
    )


def sector_panel(raw_wide: DataFrame, parser: str = "strict") -> DataFrame:
    """Long clean sector panel of the wide feed (see ``unpivot_sectors``)."""
    return unpivot_sectors(sector_kept_months(raw_wide), asset_columns(raw_wide), parser)


def sector_factor_series(raw_wide: DataFrame, parser: str = "strict") -> DataFrame:
    """The wide feed's ``rf`` and ``mkt_rf`` columns over its kept months."""
    return sector_kept_months(raw_wide).select(
        "universe_id",
        "period",
        "period_idx",
        percent_value("rf", parser).alias("rf"),
        percent_value("mkt_rf", parser).alias("mkt_rf"),
    )


def require_unique(df: DataFrame, key: list[str]) -> DataFrame:
    """Fail the job when a key occurs twice; otherwise pass the rows through."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    check = F.when(n > 1, F.raise_error(F.lit(f"duplicate key {key}"))).otherwise(F.lit(True))
    return df.withColumn("_unique", check).where("_unique").drop("_unique")


def sector_quarantine(raw_wide: DataFrame) -> DataFrame:
    """Rows and cells of the wide feed that ingestion cannot use, with the reason."""
    bad_month = raw_wide.where(~month_is_valid("mdate")).select(
        "universe_id",
        "mdate",
        F.lit("bad_month").alias("reason"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("mdate").alias("text"),
    )
    months = _wide_months(raw_wide)
    conflict = months.where("conflict").select(
        "universe_id",
        F.col("row.mdate").alias("mdate"),
        F.lit("conflict").alias("reason"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("text"),
    )
    cols = [c for c in raw_wide.columns if c not in ("universe_id", "mdate", "loaded_at")]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"row.{c}").alias("text")) for c in cols])
    bad_cells = (
        months.where(~F.col("conflict"))
        .select("universe_id", F.col("row.mdate").alias("mdate"), F.inline(cells))
        .where(strict_percent_bad("text"))
        .select("universe_id", "mdate", F.lit("bad_cell").alias("reason"), "column_name", "text")
    )
    return bad_month.unionByName(conflict).unionByName(bad_cells)



# ------------------------------------------------------ correction feed


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The deciding correction of each cell: latest ``revised_at``, then greatest id."""
    good = corrections.where(month_is_valid("mdate")).select(
        "universe_id", "asset_id", parse_month("mdate").alias("period"), "revised_at", "correction_id", "op", "ret"
    )
    return good.groupBy(*CELL_KEY).agg(F.max(F.struct("revised_at", "correction_id", "op", "ret")).alias("c")).select(
        *CELL_KEY,
        F.col("c.op").alias("op"),
        strict_percent_value(F.col("c.ret")).alias("ret"),
        F.col("c.revised_at").alias("revised_at"),
        F.col("c.correction_id").alias("correction_id"),
    )


def apply_corrections(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge the correction feed into a clean panel.

    Upserts replace or add cells (their ``loaded_at`` becomes the revision
    time), deletes remove them, untouched cells pass through. The merge is a
    full outer join on the cell key; replaying the same feed gives the same
    panel because each cell's deciding correction is a maximum.
    """
    fix = latest_corrections(corrections).select(
        *CELL_KEY, F.col("op").alias("c_op"), F.col("ret").alias("c_ret"), F.col("revised_at").alias("c_at")
    )
    merged = panel.join(fix, list(CELL_KEY), "full_outer")
    upsert = F.col("c_op") == "upsert"
    return merged.where(F.col("c_op").isNull() | upsert).select(
        *CELL_KEY,
        F.when(upsert, F.col("c_ret")).otherwise(F.col("ret")).alias("ret"),
        F.when(upsert, F.col("c_at")).otherwise(F.col("loaded_at")).alias("loaded_at"),
    )
