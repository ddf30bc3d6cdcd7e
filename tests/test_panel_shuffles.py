"""The return panel is shuffled by asset once and by month once, on returns made up for these tests."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from xsmom.operators import ingest
from xsmom.operators.panel import dealt, group_calendar, lag_periods, with_next_period, with_period_idx
from xsmom.operators.ranks import leg_positions, rank_one, rank_signals, top_bottom_k
from xsmom.operators.vintages import known_signals, return_versions
from xsmom.plans.sector import sector_signals
from xsmom.plans.stock import spread_series, stock_signals
from xsmom.plans.sweeps import _spreads, _stack, _topk_legs

RAW = "universe_id bigint, asset_id bigint, mdate string, ret string, source string, loaded_at timestamp"


def _raw(spark, n_assets: int = 4):
    loaded = dt.datetime(2001, 1, 1)
    months = [f"{2000 + m // 12}{m % 12 + 1:02d}" for m in range(15)]
    return spark.createDataFrame([(1, a, m, f"{a}.5%", "made-up", loaded) for a in range(n_assets) for m in months], RAW)


def _shuffles(df) -> list[str]:
    """The keys of each shuffle of the plan that has assets in its rows or keeps its number of tasks."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return re.findall(r"Exchange hashpartitioning\(([^()]*asset_id[^()]*|[^()]*(?=, \d+\), REPARTITION_BY_NUM)), \d+\)", plan)


def _all_shuffles(df) -> list[str]:
    """The keys of every shuffle of the plan."""
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return re.findall(r"Exchange hashpartitioning\(([^()]*), \d+\)", plan)


def test_an_assets_history_is_shuffled_once(spark):
    raw = _raw(spark)
    lagged = lag_periods(with_period_idx(ingest.clean_stock_panel(raw), calendar=ingest.stock_calendar(raw)))
    plan = lagged._jdf.queryExecution().executedPlan().toString()
    assert _shuffles(lagged) == ["universe_id, asset_id"]
    assert "SortMergeJoin" not in plan


def test_both_legs_take_one_shuffle_by_month(spark):
    raw = _raw(spark)
    spreads = spread_series(stock_signals(ingest.clean_stock_panel(raw), calendar=ingest.stock_calendar(raw)), 2)
    assert _shuffles(spreads) == ["universe_id, period", "universe_id, asset_id"]
    assert {(round(r.winner, 9), round(r.loser, 9)) for r in spreads.collect()} == {(0.03, 0.01)}


def test_months_are_numbered_across_gaps(spark):
    """Universe 1 lacks some months, universe 2 none, and universe 3 has one month only."""
    months = {1: [0, 1, 2, 5, 6, 11, 12, 30], 2: list(range(14)), 3: [7]}
    rows = [(u, a, dt.date(1999 + (m + 10) // 12, (m + 10) % 12 + 1, 1), 0.1) for u, ms in months.items() for m in ms for a in (1, 2) if (m + a) % 5]
    panel = spark.createDataFrame(rows, "universe_id bigint, asset_id bigint, period date, ret double")
    known = {u: sorted({r[2] for r in rows if r[0] == u}) for u in months}
    got = with_period_idx(panel, calendar=group_calendar(panel)).collect()
    assert len(got) == len(rows)
    assert all(r.period_idx == known[r.universe_id].index(r.period) + 1 for r in got)
    assert dict(with_period_idx(panel).select(F.col("period_idx")).dtypes) == {"period_idx": "int"}


def test_cells_are_copied_to_configurations_after_the_shuffle(spark):
    configs = [{"config_id": 1, "k": 1}, {"config_id": 2, "k": 2}]
    cells = spark.createDataFrame([(1, dt.date(2000, 1, 1), a, a / 10) for a in range(1, 5)], "universe_id bigint, period date, asset_ord int, ret double")
    stacked = _stack(dealt(cells, "universe_id", "period"), ["universe_id", "period", "asset_ord"], configs, {"signal": lambda c: F.col("ret"), "ret": lambda c: F.col("ret")})
    spreads = _spreads(_topk_legs(stacked, configs, "asset_ord"))
    assert _all_shuffles(spreads) == ["universe_id, period"]
    assert {r.config_id: round(r.spread, 9) for r in spreads.collect()} == {1: 0.3, 2: 0.2}


def test_sector_months_are_dealt_to_all_tasks_before_they_are_unpivoted(spark):
    wide = spark.createDataFrame([(u, f"2000{m:02d}", "1%", "1%", f"{m}%", "2%", dt.datetime(2001, 1, 1)) for u in (1, 2) for m in range(1, 5)], "universe_id bigint, mdate string, rf string, mkt_rf string, autos string, banks string, loaded_at timestamp")
    signals = sector_signals(ingest.sector_panel(wide), 2)
    assert _shuffles(signals) == ["universe_id"]
    found = {(r.period.month, r.asset): r.signal and round(r.signal, 9) for r in signals.where("universe_id = 2").collect()}
    assert found == {(m, a): None if m < 3 else 0.02 if a == "banks" else (2 * m - 3) / 200 for m in range(1, 5) for a in ("autos", "banks")}


def test_months_to_rank_are_dealt_to_all_tasks(spark):
    rows = [(1, dt.date(2000, m, 1), a, float(a % 3)) for m in (1, 2) for a in range(1, 5)]
    ranked = rank_one(spark.createDataFrame(rows, "universe_id bigint, period date, asset_id bigint, signal double"), "average")
    assert _shuffles(ranked) == ["universe_id, period"]
    assert {r.asset_id: r["rank"] for r in ranked.where("period = '2000-02-01'").collect()} == {3: 1.0, 1: 2.5, 4: 2.5, 2: 4.0}


def test_loads_are_shuffled_by_asset_once_for_signals_as_known(spark):
    raw = _raw(spark)
    calendar = ingest.stock_calendar(raw)
    known = known_signals(with_period_idx(return_versions(raw), calendar=calendar), calendar)
    assert _shuffles(known) == ["universe_id, asset_id"]


def test_the_next_month_is_found_across_gaps(spark):
    months = {1: [0, 1, 2, 5, 6, 11, 12, 30], 2: list(range(14)), 3: [7]}
    rows = [(u, a, dt.date(1999 + (m + 10) // 12, (m + 10) % 12 + 1, 1), 0.1) for u, ms in months.items() for m in ms for a in (1, 2)]
    panel = spark.createDataFrame(rows, "universe_id bigint, asset_id bigint, period date, ret double")
    known = {u: [*sorted({r[2] for r in rows if r[0] == u}), None] for u in months}
    calendar = group_calendar(panel)
    got = with_next_period(with_period_idx(panel, calendar=calendar), calendar).collect()
    assert len(got) == len(rows)
    assert all(r.next_period == known[r.universe_id][known[r.universe_id].index(r.period) + 1] for r in got)


def _sorts(df) -> int:
    """How often the plan sorts rows by a signal."""
    return len(re.findall(r"Sort \[[^\]]*_s\d*#", df._jdf.queryExecution().executedPlan().toString()))


def test_a_month_is_sorted_once_for_both_ends(spark):
    """Equal signals go by asset from either end; an asset without a signal has no place."""
    values = {1: 0.2, 2: 0.1, 3: 0.3, 4: 0.1, 5: 0.3, 6: None, 7: 0.3, 8: 0.2}
    rows = [(1, dt.date(2000, 1, 1), a, v, 0.0) for a, v in values.items()]
    signals = spark.createDataFrame(rows, "universe_id bigint, period date, asset_id bigint, signal double, ret double")
    known = [a for a, v in values.items() if v is not None]
    top, bottom = sorted(known, key=lambda a: (-values[a], a)), sorted(known, key=lambda a: (values[a], a))
    legs = top_bottom_k(signals, 2)
    assert _sorts(legs) == 1
    found = legs.collect()
    assert {r.asset_id for r in found if r.is_winner} == set(top[:2]) and {r.asset_id for r in found if r.is_loser} == set(bottom[:2])
    places = leg_positions(signals, {12: "signal"}, ("ret",))
    assert _sorts(places) == 1
    assert {r.asset_id: (r.from_top, r.from_bottom, r.n_signals) for r in places.collect()} == {a: (top.index(a) + 1, bottom.index(a) + 1, 7) for a in known}
    ranks = rank_signals(signals)
    assert _sorts(ranks) == 1
    assert {r.asset_id: r.rank_first for r in ranks.collect()} == {a: bottom.index(a) + 1 for a in known}
