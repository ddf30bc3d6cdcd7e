"""Industries built from stocks on a small made-up panel, against plain Python."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from xsmom.operators.panel import with_period_idx
from xsmom.plans import industries

# Spelling and white space of a name do not matter; the last two assets have none.
SECTORS = ["Oil", " oil", "OIL\t", "Banks", "banks ", "Food", "food", "Ships", "ships", "Mines", " ", None]
MONTHS = 40


def month(i: int) -> datetime.date:
    return datetime.date(2000 + i // 12, i % 12 + 1, 1)


@pytest.fixture(scope="module")
def cells():
    rnd = random.Random(4)
    out = {}
    for a in range(len(SECTORS) + 1):  # the last asset is in no list of securities
        for i in range(MONTHS):
            if i != 17 and not (SECTORS[a : a + 1] == ["Mines"] and i > 30):
                out[a, i] = None if rnd.random() < 0.03 else round(rnd.gauss(a / 100, 0.05), 4)
    return out


@pytest.fixture(scope="module")
def tables(spark, cells):
    panel = spark.createDataFrame([(a % 2, a, month(i), r) for (a, i), r in cells.items()], "universe_id bigint, asset_id bigint, period date, ret double")
    return panel.repartition(3), spark.createDataFrame(list(enumerate(SECTORS)), "asset_id bigint, sector string")


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def _returns(cells, others=None):
    parts = defaultdict(list)
    for (a, i), r in cells.items():
        name = ((SECTORS[a] if a < len(SECTORS) else None) or "").strip().lower() or others
        if name is not None and r is not None:
            parts[name, i].append(r)
    return {c: _mean(rs) for c, rs in parts.items()}


def test_spread_across_industries(tables, cells):
    returns = _returns(cells)
    months = sorted({i for _, i in returns})
    names = sorted({n for n, _ in returns})
    want = {}
    for at in range(12, len(months)):
        past = {n: [returns.get((n, i)) for i in months[at - 12 : at]] for n in names}
        s = {n: round(sum(p) / 12, 12) for n, p in past.items() if None not in p}
        win, lose = (sorted(s, key=lambda n: (sign * s[n], n))[: len(s) // 2] for sign in (-1, 1))
        w, l = (_mean(returns.get((n, months[at])) for n in leg) for leg in (win, lose))
        if None not in (w, l):
            want[month(months[at])] = (len(s), w, l, w - l)
    got = {r.period: tuple(r)[1:] for r in industries.industry_spread(industries.industry_returns(*tables)).collect()}
    assert got.keys() == want.keys() and {n for n, *_ in want.values()} == {4, 5}
    assert all(got[p] == pytest.approx(want[p], abs=1e-12) for p in want)


def test_parts_of_the_spread(tables, cells):
    panel, securities = tables
    got = {r.universe_id: r for r in industries.attribute_spread(with_period_idx(panel), securities, k=2).collect()}
    returns = _returns(cells, "")
    months = sorted({i for _, i in cells})
    name = lambda a: ((SECTORS[a] if a < len(SECTORS) else None) or "").strip().lower()
    for u in (0, 1):
        spreads, parts = [], []
        for at in range(12, len(months)):
            i, s = months[at], {}
            for a in range(u, len(SECTORS) + 1, 2):
                past = [cells.get((a, j)) for j in months[at - 12 : at]]
                if None not in past and (a, i) in cells:
                    s[a] = round(sum(past) / 12, 12)
            if len(s) < 4:
                continue
            legs = [sorted(s, key=lambda a: (sign * s[a], a))[:2] for sign in (-1, 1)]
            own = [_mean(cells[a, i] for a in leg) for leg in legs]
            if None not in own:
                spreads.append(own[0] - own[1])
                parts.append(_mean(returns[name(a), i] for a in legs[0] if cells[a, i] is not None) - _mean(returns[name(a), i] for a in legs[1] if cells[a, i] is not None))
        assert len(spreads) > 5 and got[u].n_months == len(spreads)
        assert (got[u].mean_spread, got[u].mean_industry) == pytest.approx((_mean(spreads), _mean(parts)))
        assert got[u].mean_industry + got[u].mean_stock == pytest.approx(got[u].mean_spread)
