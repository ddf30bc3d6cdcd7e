"""Catalog-level checks: what each universe and each security actually holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.operators import ingest
from xsmom.sources.tables import read_table

# Months without a delisting date run to the end of the data's span.
OPEN_SPAN_END = "2012-12-01"


def listing_spans(securities: DataFrame, open_end: str = OPEN_SPAN_END) -> DataFrame:
    """Each security's listing span as first and last month, and the months it covers."""
    start = F.trunc("listed", "month")
    end = F.trunc(F.coalesce(F.col("delisted"), F.to_date(F.lit(open_end))), "month")
    return securities.select(
        "asset_id",
        "universe_id",
        start.alias("span_start"),
        end.alias("span_end"),
        (F.months_between(end, start).cast("bigint") + 1).alias("expected"),
    )


def listing_coverage(panel: DataFrame, securities: DataFrame, open_end: str = OPEN_SPAN_END) -> DataFrame:
    """Per security: expected months, cells inside and outside the span, gaps, NULL returns.

    The span table is joined to the panel, the cells are counted per asset with partial aggregation, and the
    counts are joined back to every security, so one with no cells shows 0.
    """
    spans = listing_spans(securities, open_end)
    cells = panel.select("asset_id", "period", "ret").join(spans.select("asset_id", "span_start", "span_end"), "asset_id")
    inside = (F.col("period") >= F.col("span_start")) & (F.col("period") <= F.col("span_end"))
    counts = cells.groupBy("asset_id").agg(
        F.count_if(inside).alias("present"),
        F.count_if(~inside).alias("outside"),
        F.count_if(F.col("ret").isNull()).alias("null_returns"),
    )
    out = spans.join(counts, "asset_id", "left")
    present = F.coalesce("present", F.lit(0)).cast("bigint")
    return out.select(
        "asset_id",
        "universe_id",
        "expected",
        present.alias("present"),
        F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside"),
        (F.col("expected") - present).alias("missing"),
        F.coalesce("null_returns", F.lit(0)).cast("bigint").alias("null_returns"),
    )


def listing_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each security's listing span with the months it has in the clean panel."""
    panel = ingest.clean_stock_panel(read_table(spark, data_dir, "stock_returns"))
    return listing_coverage(panel, read_table(spark, data_dir, "securities"))


def _holdings(panel: DataFrame, asset: str) -> DataFrame:
    return panel.groupBy("universe_id").agg(
        F.count_distinct(asset).alias("n_assets"),
        F.count_distinct("period").alias("n_periods"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def universe_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per catalog universe with the assets and months its clean data holds."""
    stock = _holdings(ingest.clean_stock_panel(read_table(spark, data_dir, "stock_returns")), "asset_id")
    sector = _holdings(ingest.sector_panel(read_table(spark, data_dir, "sector_returns_wide")), "asset")
    universes = read_table(spark, data_dir, "universes")
    held = stock.withColumn("_kind", F.lit("stock")).unionByName(sector.withColumn("_kind", F.lit("sector")))
    out = universes.join(held, (universes.universe_id == held.universe_id) & (universes.kind == held._kind), "left")
    return out.select(
        universes.universe_id,
        "name",
        "kind",
        "region",
        F.coalesce("n_assets", F.lit(0)).cast("bigint").alias("n_assets"),
        F.coalesce("n_periods", F.lit(0)).cast("bigint").alias("n_periods"),
        "first_period",
        "last_period",
    )
