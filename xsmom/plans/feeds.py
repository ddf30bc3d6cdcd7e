"""Jobs over the raw feeds: clean tables, quarantines, parser tables, load checks.

Each job takes a Spark session and the folder that holds the feed tables and
returns a lazy DataFrame; ``write_*`` helpers persist the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.functions.parsing import (
    month_is_valid,
    parse_month,
    strict_percent_bad,
    strict_percent_value,
    suffix_percent_bad,
    suffix_percent_value,
)
from xsmom.operators import ingest
from xsmom.operators.vintages import value_history
from xsmom.sources.tables import read_table, work_folder, write_partitioned


def ingest_stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean stock panel: one parsed return per universe, asset and month."""
    return ingest.clean_stock_panel(read_table(spark, data_dir, "stock_returns"))


def stock_return_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stock rows that cannot be used (bad month or bad return), with the reason."""
    return ingest.stock_quarantine(read_table(spark, data_dir, "stock_returns"))


def ingest_factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-free and market excess returns per stock universe and month."""
    return ingest.clean_factor_series(read_table(spark, data_dir, "factor_returns"))


def ingest_sector_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long sector panel unpivoted from the wide feed."""
    return ingest.sector_panel(read_table(spark, data_dir, "sector_returns_wide"))


def sector_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide feed's risk-free and market excess columns per universe and month."""
    return ingest.sector_factor_series(read_table(spark, data_dir, "sector_returns_wide"))


def sector_wide_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, months and cells of the wide feed that ingestion cannot use."""
    return ingest.sector_quarantine(read_table(spark, data_dir, "sector_returns_wide"))


def apply_return_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean stock panel with the correction feed merged in."""
    panel = ingest_stock_returns(spark, data_dir)
    return ingest.apply_corrections(panel, read_table(spark, data_dir, "return_corrections"))


def return_history(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Every value each stock return has had, with the span of time in which it held.

    Writes the history to ``history_path`` (a new work folder if not given) and returns what it wrote.
    """
    path = history_path or f"{work_folder(spark, 'return-history')}/history"
    history = value_history(read_table(spark, data_dir, "stock_returns"), read_table(spark, data_dir, "return_corrections"))
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stock_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of load figures: rows read, rows with a usable month, bad and quarantined rows."""
    return ingest.stock_load_counts(read_table(spark, data_dir, "stock_returns"))


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the raw stock feed loaded more than once, repeats versus conflicts."""
    return ingest.duplicate_keys(read_table(spark, data_dir, "stock_returns"))


def universe_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per universe: raw, bad and missing rows and the cells the clean panel keeps."""
    return ingest.universe_quality(read_table(spark, data_dir, "stock_returns"))


def _distinct_texts(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_returns").select(col).where(F.col(col).isNotNull()).distinct()


def parse_percent_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct return text with its strict value and whether it is unreadable."""
    return _distinct_texts(spark, data_dir, "ret").select(
        "ret", strict_percent_value("ret").alias("value"), strict_percent_bad("ret").alias("bad")
    )


def parse_percent_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct return text with its lenient value (unreadable becomes NULL)."""
    return _distinct_texts(spark, data_dir, "ret").select("ret", strict_percent_value("ret").alias("value"))


def parse_percent_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct return text under the suffix reading (divide only with a ``%``)."""
    return _distinct_texts(spark, data_dir, "ret").select(
        "ret", suffix_percent_value("ret").alias("value"), suffix_percent_bad("ret").alias("bad")
    )


def parse_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct month label with its first and last day, or flagged as bad."""
    return _distinct_texts(spark, data_dir, "mdate").select(
        "mdate",
        parse_month("mdate").alias("period"),
        F.last_day(parse_month("mdate")).alias("month_end"),
        (~month_is_valid("mdate")).alias("bad"),
    )


def write_stock_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the stock ingest as a load job and return its load figures.

    Writes ``{out_dir}/stock_panel`` partitioned by universe and
    ``{out_dir}/stock_quarantine``; both writes overwrite, so a rerun after a
    stop produces the same tables. The returned one-row table counts rows
    read, kept and quarantined, and the cells written, so nothing is dropped
    silently.
    """
    raw = read_table(spark, data_dir, "stock_returns")
    result = ingest.ingest_stock(raw)
    write_partitioned(result.panel, f"{out_dir}/stock_panel")
    result.quarantine.write.mode("overwrite").parquet(f"{out_dir}/stock_quarantine")
    cells = spark.read.parquet(f"{out_dir}/stock_panel").count()
    return result.counts.withColumn("cells_written", F.lit(cells))


def write_sector_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the long sector panel (checked unique), its factors and its quarantine."""
    raw = read_table(spark, data_dir, "sector_returns_wide")
    panel = ingest.require_unique(ingest.sector_panel(raw), ["universe_id", "period", "asset"])
    write_partitioned(panel, f"{out_dir}/sector_panel")
    write_partitioned(ingest.sector_factor_series(raw), f"{out_dir}/sector_factors")
    ingest.sector_quarantine(raw).write.mode("overwrite").parquet(f"{out_dir}/sector_quarantine")


def write_factor_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the clean factor table and the factor rows with a bad month."""
    raw = read_table(spark, data_dir, "factor_returns")
    write_partitioned(ingest.clean_factor_series(raw), f"{out_dir}/factors")
    ingest.factor_quarantine(raw).write.mode("overwrite").parquet(f"{out_dir}/factor_quarantine")
