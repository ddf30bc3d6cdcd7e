"""Edge cases of reports: missing figures, exact fits, bad month labels, changed inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from xsmom.functions.stats import format_metric
from xsmom.operators.ingest import sector_quarantine
from xsmom.plans import stock
from xsmom.sources.tables import read_table


def test_missing_figures_have_no_text(spark):
    df = spark.createDataFrame([(1.5,), (None,)], "x double")
    got = df.select(*[format_metric("x", 2, s).alias(s) for s in ("fixed", "percent", "round")]).collect()
    assert tuple(got[0]) == ("1.50", "150.00%", "1.50")
    assert tuple(got[1]) == (None, None, None)


def test_bad_month_of_the_wide_feed_is_quoted(spark, data_root):
    wide = read_table(spark, f"{data_root}/sf0.001", "sector_returns_wide").limit(1).withColumn("mdate", F.lit("2001-13"))
    got = sector_quarantine(wide).where("reason = 'bad_month'").collect()
    assert [(r.column_name, r.text) for r in got] == [(None, "2001-13")]


def test_results_follow_a_changed_input(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for name in ("stock_returns", "factor_returns"):
        read_table(spark, source, name).write.parquet(f"{scratch}/{name}.parquet")
    before = stock.long_short_study(spark, scratch).count()
    assert before > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
    read_table(spark, source, "stock_returns").limit(0).write.mode("overwrite").parquet(f"{scratch}/stock_returns.parquet")
    assert stock.long_short_returns(spark, scratch).count() == 0
