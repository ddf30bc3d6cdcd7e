"""Hard negatives against brute force on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from xsmom.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, whole string"


def _brute_force(rows: list[tuple]) -> list[tuple]:
    good = [(i, [int(np.floor(256 * float(x))) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a[1], b[1]))
    out = []
    for a in (r for r in good if r[0] % 10 == 0):
        best = sorted((-score(a, b), b[0]) for b in good if b is not a and b[2] == a[2])[:5]
        for p, i in best:
            near = sorted((-score(a, b), b[0]) for b in good if b[2] != a[2] and 50 * -p <= 100 * score(a, b) <= 95 * -p)[:3]
            out += [(a[0], i, rank, j, -p, -n) for rank, (n, j) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 7])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROWS", 32)
    rnd = np.random.default_rng(block)
    centres = rnd.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + 0.7 * rnd.normal(size=20)).astype("f4").tolist(), int(i % 6 if i % 4 else rnd.integers(0, 6))) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1], i % 4) for i in range(40)]  # ties
    rows += [(500, rows[0][1][:7], 1), (510, [], 1), (520, None, 1), (530, rows[0][1], None), (540, [1.0, None], 1), (550, [float("nan")] * 20, 1), (None, rows[0][1], 1), (560, rows[1][1], 77)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(6)
    got = negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0, block=block).collect()
    want = _brute_force(rows)
    assert len(want) > 300 and sorted(map(tuple, got)) == want


def test_bounds_hold_and_narrow():
    rnd = np.random.default_rng(1)
    a, b = (np.repeat(rnd.integers(-300, 300, (50, 16)), 4, axis=1) + rnd.integers(-9, 9, (50, 64)) for _ in "ab")
    exact, width = a @ b.T, []
    for segments in negatives.SEGMENTS:
        least, most = negatives.bounds(negatives.summary(a, segments), negatives.summary(b, segments))
        assert (least <= exact).all() and (exact <= most).all()
        width.append((most - least).mean())
    assert width[1] < width[0] / 10


def test_empty_and_repeated_rows(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [(1, [1.0], 0, "", ""), (1, [1.0], 0, "", ""), (2, [0.75], 1, "", "")]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 2, 65536, 49152)] * 2
