"""Configuration sweeps agree with the single studies they generalize."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from xsmom.operators import ingest
from xsmom.plans import sector, stock, sweeps
from xsmom.sources.tables import read_table

CLASSIC = {"config_id": 1, "lookback": 12, "k": 15, "loser_max": 15, "winner_min": 16, "rank_method": "first",
           "parser": "strict", "maxlags": 6}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_classic_stock_configuration_is_the_long_short_study(spark, folder):
    raw = read_table(spark, folder, "stock_returns")
    factors = ingest.clean_factor_series(read_table(spark, folder, "factor_returns"))
    other = dict(CLASSIC, config_id=2, lookback=6, k=5, maxlags=3)
    got = {r.universe_id: r for r in sweeps.sweep_stock(ingest.clean_stock_panel(raw), factors, [CLASSIC, other]).where("config_id = 1").collect()}
    want = {r.universe_id: r for r in stock.long_short_study(spark, folder).collect()}
    assert set(got) == set(want)
    for u, w in want.items():
        g = got[u]
        assert g.n_obs == w.n_obs
        for c in ("mean", "sd", "sharpe_annual", "alpha", "beta", "hac_se_beta"):
            assert getattr(g, c) == pytest.approx(getattr(w, c), rel=1e-9, abs=1e-15)


def test_sector_threshold_configuration_is_the_leg_spread(spark, folder):
    raw = read_table(spark, folder, "sector_returns_wide")
    got = {r.universe_id: r for r in sweeps.sweep_sector(raw, [CLASSIC]).collect()}
    legs = sector.threshold_leg_returns(sector.sector_signals(ingest.sector_panel(raw)), "first", 15, 16)
    spread = legs.where(F.col("winner").isNotNull() & F.col("loser").isNotNull()).select(
        "universe_id", (F.col("winner") - F.col("loser")).alias("s")
    )
    want = {r.universe_id: r for r in spread.groupBy("universe_id").agg(F.count("s").alias("n"), F.avg("s").alias("m")).collect()}
    assert set(got) == set(want)
    for u, w in want.items():
        assert got[u].n_obs == w.n and got[u].mean == pytest.approx(w.m, rel=1e-9)


def test_sector_topk_configuration_is_the_sector_study(spark, folder):
    cfg = dict(CLASSIC, rank_method="top_bottom_k")
    got = {r.universe_id: r for r in sweeps.sweep_sector(read_table(spark, folder, "sector_returns_wide"), [cfg]).collect()}
    want = {r.universe_id: r for r in sector.sector_long_short_study(spark, folder).collect()}
    assert set(got) == set(want)
    for u, w in want.items():
        assert got[u].n_obs == w.n_obs
        for c in ("mean", "sd", "beta", "hac_se_beta"):
            assert getattr(got[u], c) == pytest.approx(getattr(w, c), rel=1e-9, abs=1e-15)


def test_sector_configurations_with_the_same_legs_keep_their_own_lags(spark, folder):
    raw = read_table(spark, folder, "sector_returns_wide")
    configs = [CLASSIC, dict(CLASSIC, config_id=2, maxlags=1), dict(CLASSIC, config_id=3, winner_min=20)]
    got = {(r.config_id, r.universe_id): r for r in sweeps.sweep_sector(raw, configs).collect()}
    for c in configs[1:]:
        alone = sweeps.sweep_sector(raw, [c]).collect()
        assert alone and all(tuple(got[c["config_id"], r.universe_id]) == pytest.approx(tuple(r), rel=1e-9) for r in alone)
