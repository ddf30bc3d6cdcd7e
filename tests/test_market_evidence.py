"""Market states, residual momentum, luck among configurations and the history of values, against plain Python on made-up rows."""

from __future__ import annotations

import datetime
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from xsmom.operators import ingest
from xsmom.operators.inference import best_of_many, block_luck, circular_blocks
from xsmom.operators.vintages import value_history


def month(i: int) -> datetime.date:
    return datetime.date(2000 + i // 12, i % 12 + 1, 1)


def test_luck_of_resamples():
    draw = np.random.default_rng(4)
    x = draw.normal(0, 1, 31)
    x[[2, 3, 17]] = np.nan
    starts, length = circular_blocks(31, 50, 12, 9)
    assert length.tolist() == [12, 12, 7]
    own = x[~np.isnan(x)]
    for row, luck in zip(starts, block_luck(x, starts, length)):
        drawn = np.concatenate([x[(s + np.arange(n)) % 31] for s, n in zip(row, length)])
        assert abs(luck - (np.nanmean(drawn) - own.mean()) / (own.std(ddof=1) / np.sqrt(len(own)))) < 1e-9


def test_best_of_many(spark):
    draw = np.random.default_rng(6)
    rows = [(u, c, month(i), float(draw.normal(0.02 if (u, c) == (1, 7) else 0.0, 0.04))) for u in (1, 2) for c in range(1, 9) for i in range(120)]
    rows += [(1, 9, month(i), 1.0) for i in range(60)] + [(2, 9, month(i), float(i)) for i in range(23)] + [(3, 1, month(0), 0.5)]
    series = spark.createDataFrame(rows, "universe_id bigint, config_id int, period date, spread double")
    first, again = ({r.universe_id: r for r in best_of_many(df).collect()} for df in (series, series.repartition(3)))
    assert first == again and set(first) == {1, 2}
    assert (first[1].best_config, first[1].n_configs, first[1].n_months) == (7, 8, 120)
    assert first[1].p_value < 0.01 and all(r.p_single <= r.p_value for r in first.values())
    assert first[2].p_value > 2 * first[2].p_single


def test_history_gives_back_every_past_panel(spark):
    draw = np.random.default_rng(8)
    at = lambda d: datetime.datetime(2020, 1, 1) + datetime.timedelta(days=int(d))
    texts = ["1%", "1.00%", "2%", "", "x", None]
    cell = lambda: (1, int(draw.integers(0, 12)), ["200001", " 200001", "200002", "200013"][draw.integers(0, 4)])
    loads = [(*cell(), texts[draw.integers(0, 6)], "feed", at(draw.integers(0, 20))) for _ in range(150)]
    fixes = [(i, *cell(), ["upsert", "upsert", "delete"][draw.integers(0, 3)], texts[draw.integers(0, 6)], at(draw.integers(10, 30))) for i in range(60)]
    raw = spark.createDataFrame(loads + loads[:20], "universe_id bigint, asset_id bigint, mdate string, ret string, source string, loaded_at timestamp")
    corrections = spark.createDataFrame(fixes, "correction_id bigint, universe_id bigint, asset_id bigint, mdate string, op string, ret string, revised_at timestamp")
    spans = defaultdict(list)
    for r in value_history(raw, corrections).collect():
        spans[r.asset_id, r.period].append((r.valid_from, r.valid_to or datetime.datetime.max, r.ret))
    for own in spans.values():
        own.sort(key=lambda s: s[0])
        assert all(a[1] < b[0] or (a[1] == b[0] and a[2] != b[2]) for a, b in zip(own, own[1:]))
    for day in (3, 12, 19, 40):
        known = ingest.apply_corrections(ingest.clean_stock_panel(raw.where(F.col("loaded_at") <= at(day))), corrections.where(F.col("revised_at") <= at(day)))
        then = {k: ret for k, own in spans.items() for start, end, ret in own if start <= at(day) < end}
        assert then == {(r.asset_id, r.period): r.ret for r in known.collect()}
