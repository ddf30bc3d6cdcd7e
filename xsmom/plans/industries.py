"""Momentum across industries built from single stocks, and the industries' part in the stock strategy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xsmom.functions.parsing import strip_text
from xsmom.operators import ingest
from xsmom.operators.panel import trailing_mean, with_period_idx
from xsmom.operators.portfolio import leg_returns, long_short
from xsmom.operators.ranks import rounded, top_bottom_k
from xsmom.sources.tables import read_table, work_folder

U = ("universe_id",)


def industry_name(sector: Column | str) -> Column:
    """The industry in lower case without outer white space, NULL if blank."""
    name = F.lower(strip_text(sector))
    return F.when(name != "", name)


def industry_returns(panel: DataFrame, securities: DataFrame, others: str | None = None) -> DataFrame:
    """Mean return of each industry's stocks in each month, over all universes.

    Assets without an industry are left out, or form the industry ``others``.
    Sums are made in each task first, so a large industry is no hot spot.
    """
    own = securities.select("asset_id", industry_name("sector").alias("industry"))
    rows = panel.where(F.col("ret").isNotNull()).select("asset_id", "period", "ret").join(own, "asset_id", "left")
    if others is not None:
        rows = rows.withColumn("industry", F.coalesce("industry", F.lit(others)))
    return rows.where(F.col("industry").isNotNull()).groupBy("industry", "period").agg(F.avg("ret").alias("ret"))


def industry_spread(returns: DataFrame, lookback: int = 12) -> DataFrame:
    """Monthly returns of the better half of the industries by signal, the worse half, and their spread.

    An industry needs no return in the month itself to be in a half. Of an odd
    number the middle one is in neither. ``returns`` has a row for each industry
    and month, so all of this is small.
    """
    numbered = with_period_idx(returns, ())
    months = numbered.select("period_idx", "period").distinct()
    # The month after an industry's last return counts too: it has a signal there.
    here_and_next = F.inline(F.array(F.struct("period_idx", "ret"), F.struct((F.col("period_idx") + 1).alias("period_idx"), F.lit(None).cast("double").alias("ret"))))
    rows = numbered.select("industry", here_and_next).groupBy("industry", "period_idx").agg(F.max("ret").alias("ret"))
    signals = trailing_mean(rows, lookback, (), "industry").where(F.col("signal").isNotNull()).join(months, "period_idx")
    month = Window.partitionBy("period")
    half = F.floor(F.count(F.lit(1)).over(month) / 2)
    legs = signals.select(
        "period",
        "ret",
        F.count(F.lit(1)).over(month).cast("int").alias("n_industries"),
        (F.row_number().over(month.orderBy(rounded().desc(), "industry")) <= half).alias("is_winner"),
        (F.row_number().over(month.orderBy(rounded(), "industry")) <= half).alias("is_loser"),
    )
    both = leg_returns(legs, ("n_industries",)).withColumn("spread", F.col("winner") - F.col("loser"))
    return both.where(F.col("spread").isNotNull()).select("period", "n_industries", "winner", "loser", "spread")


def stock_industry_study(spark: SparkSession, data_dir: str, returns_path: str | None = None) -> DataFrame:
    """The winner-minus-loser strategy across industries that are built from all stocks.

    Writes the industries' monthly returns to ``returns_path`` (a new work
    folder if not given) and studies what it wrote.
    """
    panel = ingest.clean_stock_panel(read_table(spark, data_dir, "stock_returns"))
    path = returns_path or f"{work_folder(spark, 'industry-returns')}/returns"
    industry_returns(panel, read_table(spark, data_dir, "securities")).write.mode("overwrite").parquet(path)
    return industry_spread(spark.read.parquet(path))


def attribute_spread(panel: DataFrame, securities: DataFrame, k: int = 15, lookback: int = 12) -> DataFrame:
    """Per universe: the mean spread, and what of it the legs' industries and the single stocks earned.

    The industry part of a month is the spread that the legs would have had if
    each member had earned its industry's return. Assets without an industry
    form one of their own.
    """
    none = ""
    returns = industry_returns(panel, securities, none).withColumnRenamed("ret", "industry_ret")
    own = securities.select("asset_id", industry_name("sector").alias("industry"))
    legs = top_bottom_k(trailing_mean(panel, lookback, U), k, U).join(own, "asset_id", "left").withColumn("industry", F.coalesce("industry", F.lit(none)))
    legs = legs.join(returns, ["industry", "period"], "left").withColumn("industry_ret", F.when(F.col("ret").isNotNull(), F.col("industry_ret")))
    part = leg_returns(legs, U, "industry_ret").select("universe_id", "period", (F.col("winner") - F.col("loser")).alias("industry"))
    months = long_short(legs, U).join(part, ["universe_id", "period"]).withColumn("stock", F.col("spread") - F.col("industry"))
    n = F.count(F.lit(1))
    t = lambda c: F.when(F.stddev_samp(c) >= 1e-12, F.avg(c) / (F.stddev_samp(c) / F.sqrt(n)))
    return months.groupBy("universe_id").agg(
        n.alias("n_months"),
        F.avg("spread").alias("mean_spread"),
        F.avg("industry").alias("mean_industry"),
        F.avg("stock").alias("mean_stock"),
        t("industry").alias("t_industry"),
        t("stock").alias("t_stock"),
    )


def industry_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-short profit of each stock universe, split into industries and single stocks."""
    raw = read_table(spark, data_dir, "stock_returns")
    panel = with_period_idx(ingest.clean_stock_panel(raw), U, ingest.stock_calendar(raw))
    return attribute_spread(panel, read_table(spark, data_dir, "securities"))
