"""The nine-month, four-asset table whose ties separate the ranking rules.

Inputs and expected values follow the documented golden case: lookback 2,
legs of 2, loser ranks up to 2, winner ranks from 3, Newey-West with 2 lags.
The table goes through the real wide-feed path: percent text, unpivot,
signals, legs, studies.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from xsmom.operators import ingest
from xsmom.operators.panel import complete_months
from xsmom.operators.portfolio import sharpe_stats
from xsmom.operators.ranks import rank_signals, top_bottom_k
from xsmom.operators.wealth import wealth_curves
from xsmom.plans import sector
from xsmom.plans.stock import crash_window

ROWS = [
    ("200810", "1.00%", "2.00%", "3.00%", "4.00%", "0.10%", "2.00%"),
    ("200811", "1.00%", "3.00%", "2.00%", "5.00%", "0.10%", "3.00%"),
    ("200812", "-2.00%", "1.00%", "4.00%", "3.00%", "0.10%", "1.00%"),
    ("200901", "6.00%", "-1.00%", "2.00%", "-3.00%", "0.20%", "2.00%"),
    ("200902", "-4.00%", "5.00%", "1.00%", "2.00%", "0.20%", "-1.00%"),
    ("200903", "9.00%", "-2.00%", "0.00%", "7.00%", "0.20%", "5.00%"),
    ("200904", "-3.00%", "8.00%", "5.00%", "-2.00%", "0.10%", "4.00%"),
    ("200905", "4.00%", "2.00%", "-1.00%", "0.00%", "0.10%", "-2.00%"),
    ("200906", "1.00%", "6.00%", "3.00%", "-4.00%", "0.10%", "-3.00%"),
]
ASSETS = ["Autos", "B", "C", "D"]
MONTHS = ["200812", "200901", "200902", "200903", "200904", "200905", "200906"]


@pytest.fixture(scope="module")
def wide(spark):
    df = spark.createDataFrame(ROWS, "mdate string, Autos string, B string, C string, D string, rf string, mkt_rf string")
    return df.select(F.lit(1).cast("bigint").alias("universe_id"), "*", F.lit(None).cast("timestamp").alias("loaded_at"))


@pytest.fixture(scope="module")
def signals(wide):
    return sector.sector_signals(ingest.sector_panel(wide), lookback=2)


@pytest.fixture(scope="module")
def factors(wide):
    return ingest.sector_factor_series(wide)


def _by_month(df, col):
    rows = df.orderBy("period", "asset_ord").collect()
    out = {}
    for r in rows:
        out.setdefault(r.period.strftime("%Y%m"), []).append(r[col])
    return out


def test_signals_and_three_rank_rules(signals):
    ranked = rank_signals(signals, ("universe_id",), "asset_ord")
    sig = _by_month(ranked, "signal")
    assert list(sig) == MONTHS
    assert [round(v * 100, 6) for v in sig["200812"]] == [1.0, 2.5, 2.5, 4.5]
    assert [round(v * 100, 6) for v in sig["200902"]] == [2.0, 0.0, 3.0, 0.0]
    assert _by_month(ranked, "rank_min")["200812"] == [1, 2, 2, 4]
    assert _by_month(ranked, "rank_first")["200812"] == [1, 2, 3, 4]
    assert _by_month(ranked, "rank_average")["200812"] == [1, 2.5, 2.5, 4]
    assert _by_month(ranked, "rank_min")["200902"] == [3, 1, 4, 1]
    assert _by_month(ranked, "rank_first")["200902"] == [3, 1, 4, 2]
    assert _by_month(ranked, "rank_average")["200905"] == [3.5, 3.5, 1.5, 1.5]


def test_first_rank_legs_and_spread(signals):
    legs = sector.threshold_leg_returns(signals, "first", 2, 3).orderBy("period").collect()
    assert [round(r.winner, 6) for r in legs] == [0.035, -0.005, -0.015, -0.01, -0.025, 0.03, 0.045]
    assert [round(r.loser, 6) for r in legs] == [-0.005, 0.025, 0.035, 0.08, 0.065, -0.005, -0.015]


def test_the_three_leg_rules_differ_on_the_tie(signals):
    avg = sector.threshold_leg_returns(signals, "average", 2, 3).where("period = '2008-12-01'").first()
    assert (round(avg.winner, 6), round(avg.loser, 6)) == (0.03, -0.02)
    k = top_bottom_k(signals, 2, ("universe_id",), "asset_ord").where("period = '2008-12-01'")
    flags = {r.asset_ord: (r.is_winner, r.is_loser) for r in k.collect()}
    assert flags == {1: (False, True), 2: (True, True), 4: (True, False)}


def test_leg_sharpe_ratios(signals, factors):
    legs = sector.threshold_leg_returns(signals, "first", 2, 3).join(factors, ["universe_id", "period"])
    ex = legs.select("universe_id", (F.col("winner") - F.col("rf")).alias("w"), (F.col("loser") - F.col("rf")).alias("l"))
    w = sharpe_stats(ex, ("universe_id",), "w").first()
    lo = sharpe_stats(ex, ("universe_id",), "l").first()
    assert (round(w.mean, 6), round(w.sd, 6), round(w.sharpe_annual, 6)) == (0.006429, 0.028289, 0.787195)
    assert (round(lo.mean, 6), round(lo.sd, 6), round(lo.sharpe_annual, 6)) == (0.024286, 0.036509, 2.304316)


def _first_rank_series(signals):
    legs = sector.threshold_leg_returns(signals, "first", 2, 3)
    return legs.select("universe_id", "period", "winner", "loser", (F.col("winner") - F.col("loser")).alias("spread"))


def test_wealth_raw_rebased_and_funded(signals, factors):
    series = _first_rank_series(signals).join(factors, ["universe_id", "period"])
    long = series.select(
        "universe_id", "period", F.lit("raw").alias("strategy"), F.col("spread").alias("ret")
    ).unionByName(series.select("universe_id", "period", F.lit("funded").alias("strategy"), (F.col("spread") + F.col("rf")).alias("ret")))
    curves = {r.strategy: r for r in wealth_curves(long).where("period = '2009-06-01'").collect()}
    assert round(curves["raw"].wealth, 6) == 0.870678
    assert round(curves["raw"].rebased, 6) == 0.837191
    assert round(curves["funded"].rebased, 6) == 0.845068


def test_worst_three_months_of_2009(signals, factors):
    rows = crash_window(_first_rank_series(signals), factors, 2009).orderBy("period").collect()
    assert [r.period.strftime("%Y%m") for r in rows] == ["200902", "200903", "200904"]
    assert round(rows[0].window_sum, 6) == -0.23


def test_complete_months_keep_every_asset(signals):
    c = complete_months(signals, ("universe_id",))
    counts = {r.period: r["count"] for r in c.groupBy("period").count().collect()}
    assert set(counts.values()) == {4} and len(counts) == 7
