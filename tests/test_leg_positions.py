"""Places of assets under several signals at once, on cells made up for the test."""

from __future__ import annotations

import datetime

import pytest

from xsmom.operators.ranks import leg_positions
from xsmom.plans.sweeps import _stock_spreads


def _shuffles_of_the_panel(df):
    """How often rows are dealt out by month in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(" in line and "period#" in line for line in plan.splitlines())


def test_places_from_both_ends(spark):
    day = datetime.date(2001, 1, 1)
    rows = [(1, day, 1, 0.1, 0.5, None), (1, day, 2, 0.2, 0.5, 0.3), (1, day, 3, 0.3, 0.7, 0.1), (2, day, 1, 0.4, None, None)]
    cells = spark.createDataFrame(rows, "universe_id long, period date, asset_id long, ret double, a double, b double")
    got = {(r.universe_id, r.lookback, r.asset_id): (r.from_top, r.from_bottom, r.n_signals, r.ret) for r in leg_positions(cells, {3: "a", 6: "b"}, ("ret",)).collect()}
    assert got == {
        (1, 3, 1): (2, 1, 3, 0.1),  # of equal signals the smaller asset comes first from either end
        (1, 3, 2): (3, 2, 3, 0.2),
        (1, 3, 3): (1, 3, 3, 0.3),
        (1, 6, 2): (1, 2, 2, 0.2),
        (1, 6, 3): (2, 1, 2, 0.3),
    }


@pytest.fixture
def panel(spark):
    """An empty panel whose plans stay whole."""
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation,org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation")
    yield spark.createDataFrame([], "universe_id long, asset_id long, period date, period_idx int, ret double, signal_3 double, signal_6 double")
    spark.conf.unset("spark.sql.optimizer.excludedRules")


def test_a_sweep_deals_cells_out_by_month_once(panel):
    configs = [{"config_id": i, "lookback": lb, "k": k} for i, (lb, k) in enumerate([(3, 5), (6, 5), (6, 10)])]
    assert _shuffles_of_the_panel(_stock_spreads(panel, configs)) == 1
