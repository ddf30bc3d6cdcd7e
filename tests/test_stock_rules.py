"""Stock-feed rules on small hand-built loads: repeats, revisions, gaps, ties, breadth."""

from __future__ import annotations

import datetime

from xsmom.operators import ingest
from xsmom.operators.panel import lag_periods, trailing_mean, with_period_idx
from xsmom.operators.ranks import rank_signals, rank_signals_split, top_bottom_k
from xsmom.operators.portfolio import long_short
from xsmom.operators.wealth import wealth_curves

SCHEMA = "universe_id bigint, asset_id bigint, mdate string, ret string, source string, loaded_at timestamp"


def ts(y, m, d=5):
    return datetime.datetime(y, m, d)


def test_latest_load_wins_and_ties_go_to_greatest_text(spark):
    rows = [
        (1, 10, "200001", "1.00%", "a", ts(2000, 2)),
        (1, 10, "200001", "2.00%", "a", ts(2000, 3)),  # revised later: wins
        (1, 10, "200001", "2.00%", "a", ts(2000, 3)),  # exact repeat
        (1, 11, "200001", "5.00%", "a", ts(2000, 2)),
        (1, 11, "200001", "7.00%", "a", ts(2000, 2)),  # same load time: greatest text wins
        (1, 12, "200001", None, "a", ts(2000, 2)),
        (1, 12, "200001", "x", "a", ts(2000, 2)),  # NULL text is lowest, so the bad text wins
        (1, 13, "2000-01", "1%", "a", ts(2000, 2)),  # bad month: left out
        (1, 13, " 200001", "n/a", "a", ts(2000, 2)),  # good month after trimming, bad text
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    panel = {r.asset_id: r for r in ingest.clean_stock_panel(raw).collect()}
    assert panel[10].ret == 0.02 and panel[10].loaded_at == ts(2000, 3)
    assert panel[11].ret == 0.07
    assert panel[12].ret is None
    assert panel[13].ret is None and panel[13].period == datetime.date(2000, 1, 1)
    q = {(r.asset_id, r.mdate): r.reason for r in ingest.stock_quarantine(raw).collect()}
    assert q == {(12, "200001"): "bad_return", (13, "2000-01"): "bad_month", (13, " 200001"): "bad_return"}
    dup = {r.asset_id: (r.n_rows, r.n_texts, r.conflicting) for r in ingest.duplicate_keys(raw).collect()}
    assert dup == {10: (3, 2, True), 11: (2, 2, True), 12: (2, 2, True)}
    counts = ingest.stock_load_counts(raw).first()
    assert (counts.rows_read, counts.rows_bad_month, counts.rows_bad_return) == (9, 1, 2)


def _panel(spark, cells):
    """cells: (universe, asset, yyyymm, ret) with ret a float or None."""
    rows = [(u, a, m, None if r is None else f"{r * 100:.4f}%", "a", ts(2020, 1)) for u, a, m, r in cells]
    return ingest.clean_stock_panel(spark.createDataFrame(rows, SCHEMA))


def _months(n, start=(2000, 1)):
    y, m = start
    out = []
    for _ in range(n):
        out.append(f"{y}{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_signal_bridges_absent_universe_month_but_not_a_blank_cell(spark):
    months = _months(16)
    skip = months[5]  # absent for the whole universe: bridged
    cells = [(1, a, m, 0.01 * (i + 1)) for a in (1, 2) for i, m in enumerate(months) if m != skip]
    cells = [c for c in cells if not (c[1] == 2 and c[2] == months[8])]  # one blank cell of asset 2
    p = with_period_idx(_panel(spark, cells))
    s = {(r.asset_id, r.period.strftime("%Y%m")): r.signal for r in trailing_mean(p, 12).collect()}
    assert s[(1, months[12])] is None  # 12 universe months not yet seen (one month absent)
    assert s[(1, months[13])] is not None
    assert all(s[(2, m)] is None for m in months[9:] if (2, m) in s)


def test_signal_law_later_changes_leave_earlier_signals(spark):
    months = _months(20)
    base = [(1, 1, m, 0.01 * ((i * 7) % 5 - 2)) for i, m in enumerate(months)]
    changed = [(u, a, m, (r + 0.5 if m == months[15] else r)) for u, a, m, r in base]
    sig = [
        {r.period: r.signal for r in trailing_mean(with_period_idx(_panel(spark, c)), 12).collect()}
        for c in (base, changed)
    ]
    cut = datetime.date(int(months[15][:4]), int(months[15][4:]), 1)
    assert all(sig[0][p] == sig[1][p] for p in sig[0] if p <= cut)
    assert any(sig[0][p] != sig[1][p] for p in sig[0] if p > cut)


def test_previous_month_return_is_missing_across_a_gap(spark):
    cells = [(1, 1, "200001", 0.01), (1, 1, "200003", 0.03), (1, 2, "200001", 0.1), (1, 2, "200002", 0.2), (1, 2, "200003", 0.3)]
    p = lag_periods(with_period_idx(_panel(spark, cells)), "ret", 1, ("universe_id",), "asset_id", "prev_ret")
    prev = {(r.asset_id, r.period.month): r.prev_ret for r in p.collect()}
    assert prev[(1, 3)] is None and prev[(2, 3)] == 0.2 and prev[(1, 1)] is None


def _signals(spark, rows):
    df = spark.createDataFrame(rows, "universe_id bigint, period date, asset_id bigint, signal double, ret double")
    return df


def test_top_bottom_k_ties_prefer_smaller_asset_and_need_breadth(spark):
    d = datetime.date(2001, 1, 1)
    rows = [(1, d, a, s, 0.01 * a) for a, s in [(5, 0.3), (4, 0.3), (3, 0.1), (2, 0.2), (1, 0.2)]]
    rows += [(2, d, a, 0.1 * a, 0.0) for a in range(1, 4)]  # 3 signals < 2k: no legs
    rows += [(1, d, 9, None, 0.5)]  # undefined signal: in no leg
    legs = {(r.universe_id, r.asset_id): (r.is_winner, r.is_loser) for r in top_bottom_k(_signals(spark, rows), 2).collect()}
    assert legs == {(1, 4): (True, False), (1, 5): (True, False), (1, 3): (False, True), (1, 1): (False, True)}


def test_rank_first_is_a_permutation_and_average_shares(spark):
    d = datetime.date(2001, 1, 1)
    rows = [(1, d, a, s, 0.0) for a, s in [(1, 0.2), (2, 0.1), (3, 0.2), (4, 0.2), (5, 0.05)]]
    r = {x.asset_id: x for x in rank_signals(_signals(spark, rows)).collect()}
    assert sorted(x.rank_first for x in r.values()) == [1, 2, 3, 4, 5]
    assert [r[a].rank_min for a in (1, 3, 4)] == [3, 3, 3]
    assert [r[a].rank_average for a in (1, 3, 4)] == [4.0, 4.0, 4.0]
    assert [r[a].rank_first for a in (1, 3, 4)] == [3, 4, 5]


def test_float_noise_ties_after_rounding(spark):
    d = datetime.date(2001, 1, 1)
    rows = [(1, d, 1, 0.1 + 0.2, 0.0), (1, d, 2, 0.3, 0.0)]
    r = {x.asset_id: x.rank_min for x in rank_signals(_signals(spark, rows)).collect()}
    assert r == {1: 1, 2: 1}


def test_empty_leg_drops_the_month(spark):
    d = datetime.date(2001, 1, 1)
    legs = spark.createDataFrame(
        [(1, d, 1, True, False, None), (1, d, 2, False, True, 0.01)],
        "universe_id bigint, period date, asset_id bigint, is_winner boolean, is_loser boolean, ret double",
    )
    assert long_short(legs).count() == 0


def test_wealth_wipe_out_and_missing(spark):
    rows = [(1, "s", datetime.date(2001, m, 1), r) for m, r in [(1, 0.1), (2, None), (3, -1.0), (4, 0.2)]]
    df = spark.createDataFrame(rows, "universe_id bigint, strategy string, period date, ret double")
    w = [r.wealth for r in wealth_curves(df).orderBy("period").collect()]
    assert w[0] == 1.1 and w[1] is None and w[2] == 0.0 and w[3] == 0.0
    reb = [r.rebased for r in wealth_curves(df).orderBy("period").collect()]
    assert reb[0] == 1.0 and reb[3] == 0.0


def test_corrections_upsert_delete_and_replay(spark):
    panel = _panel(spark, [(1, 1, "200001", 0.01), (1, 2, "200001", 0.02), (1, 3, "200001", 0.03)])
    corr = spark.createDataFrame(
        [
            (1, 1, 1, "200001", "5%", "upsert", ts(2013, 1)),
            (2, 1, 1, "200001", "6%", "upsert", ts(2013, 2)),  # later revision wins
            (3, 1, 2, "200001", None, "delete", ts(2013, 1)),
            (4, 1, 4, "200002", "1%", "upsert", ts(2013, 1)),  # adds a cell
            (5, 1, 3, "2000-01", "9%", "upsert", ts(2013, 1)),  # bad month: ignored
        ],
        "correction_id bigint, universe_id bigint, asset_id bigint, mdate string, ret string, op string, revised_at timestamp",
    )
    once = ingest.apply_corrections(panel, corr)
    twice = ingest.apply_corrections(once, corr)
    got = {r.asset_id: r.ret for r in once.collect()}
    assert got == {1: 0.06, 3: 0.03, 4: 0.01}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_split_ranking_equals_plain_ranking_on_ties(spark):
    d = datetime.date(2001, 1, 1)
    rows = [(1, d, a, float((a * 37) % 7) / 10, 0.0) for a in range(1, 61)]  # seven distinct values, many ties
    rows += [(1, datetime.date(2001, 2, 1), a, 0.5, 0.0) for a in range(1, 21)]  # one month all tied
    rows += [(2, d, a, a / 100, 0.0) for a in range(1, 4)]  # a small month
    sig = _signals(spark, rows)
    cols = ["universe_id", "period", "asset_id", "rank_min", "rank_first", "rank_average", "n"]
    want = sorted(map(tuple, rank_signals(sig).select(*cols).collect()))
    for budget in (1, 4, 10**6):
        got = sorted(map(tuple, rank_signals_split(sig, rows_per_task=budget).select(*cols).collect()))
        assert got == want
