"""Drawdowns of wealth curves and month-to-month rank persistence against brute force."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pandas as pd
import pytest
from xsmom.operators.wealth import max_drawdown


def _month(i: int) -> datetime.date:
    return datetime.date(2000 + i // 12, i % 12 + 1, 1)


def _drawdown_brute(points):
    """points: [(period, value or None)] in period order -> the expected row fields."""
    pts = [(p, v) for p, v in points if v is not None]
    if not pts:
        return None
    best = None  # (dd, trough_at, peak_at, peak, value)
    peak, peak_at = -math.inf, None
    for p, v in pts:
        if v >= peak:
            peak, peak_at = v, p
        if peak == 0:
            continue
        dd = v / peak - 1
        if best is None or dd < best[0]:
            best = (dd, p, peak_at, peak, v)
    if best is None:
        return None
    dd, at, peak_at, peak, value = best
    if dd >= 0:
        return (dd, None, None, None, None, None)
    back = next((p for p, v in pts if p > at and v >= peak), None)
    return (dd, peak_at, peak, at, value, back)


def test_max_drawdown_matches_brute_force(spark):
    rng = random.Random(7)
    curves = {
        "rises": [1.0, 1.1, 1.2, 1.3],
        "recovers": [1.0, 1.2, 0.9, 1.0, 1.25, 1.1],
        "never_back": [1.0, 0.8, 0.85, 0.5, 0.6],
        "equal_peaks": [1.0, 1.5, 1.2, 1.5, 0.75, 0.75, 1.5],  # two equal troughs: the earlier wins
        "gaps": [None, 1.0, None, 0.7, None, 1.1],
        "wiped": [1.0, 0.5, 0.0, 0.0],
        "all_null": [None, None],
        "one": [1.0],
        "random": [round(rng.uniform(0.5, 1.5), 4) for _ in range(40)],
    }
    rows = [(1, s, _month(i), v) for s, vs in curves.items() for i, v in enumerate(vs)]
    rows += [(2, "rises", _month(i), v) for i, v in enumerate([2.0, 1.0, 3.0])]
    df = spark.createDataFrame(rows, "universe_id int, strategy string, period date, rebased double")
    got = {(r.universe_id, r.strategy): r for r in max_drawdown(df).collect()}
    want = {(1, s): _drawdown_brute([(_month(i), v) for i, v in enumerate(vs)]) for s, vs in curves.items()}
    want[(2, "rises")] = _drawdown_brute([(_month(i), v) for i, v in enumerate([2.0, 1.0, 3.0])])
    want = {k: v for k, v in want.items() if v is not None}
    assert set(got) == set(want)
    for key, exp in want.items():
        r = got[key]
        assert r.max_drawdown == pytest.approx(exp[0], abs=1e-12), key
        assert (r.peak_period, r.trough_period, r.recovery_period) == (exp[1], exp[3], exp[5]), key
        assert r.peak_wealth == (None if exp[2] is None else pytest.approx(exp[2])), key
        assert r.trough_wealth == (None if exp[4] is None else pytest.approx(exp[4])), key
    assert got[(1, "equal_peaks")].trough_period == _month(4)
    assert got[(1, "rises")].max_drawdown == 0.0 and got[(1, "rises")].peak_period is None


def _persistence_brute(cells):
    """cells: {(universe, asset, period_idx): signal or None} -> {(universe, idx): (n, corr)}."""
    out = {}
    keys = {(u, i) for (u, _, i) in cells}
    for u, i in keys:
        pairs = [
            (cells[(u, a, i)], cells[(u, a, i - 1)])
            for (uu, a, ii) in cells
            if uu == u and ii == i and cells[(u, a, i)] is not None and cells.get((u, a, i - 1)) is not None
        ]
        if not pairs:
            continue
        now = pd.Series([round(p[0], 12) for p in pairs]).rank(method="average").to_numpy()
        prev = pd.Series([round(p[1], 12) for p in pairs]).rank(method="average").to_numpy()
        corr = None
        if len(pairs) > 1 and now.std() > 0 and prev.std() > 0:
            corr = float(np.corrcoef(now, prev)[0, 1])
        out[(u, i)] = (len(pairs), corr)
    return out
