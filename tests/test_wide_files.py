"""Wide CSV files: texts that survive, and the studies by start date against the studies of the feed."""

from __future__ import annotations

import datetime

import pytest

from xsmom.plans import sector
from xsmom.sources.tables import read_wide_files, write_wide_files

# Corrupted on purpose, to see that files hold the texts as they are.
TEXTS = ["1.5%", ' "2,5%" ', "a,b\nc", '"', None, "\\", "3%  "]


def test_odd_texts_survive(spark, scratch):
    rows = [(u, f"2000{m:02d}", t, TEXTS[m - 2], "0.1%", "0.2%", None) for u in (3, 70000000000) for m, t in enumerate(TEXTS, 1)]
    wide = spark.createDataFrame(rows, "universe_id bigint, mdate string, `Oil, gas` string, banks string, rf string, mkt_rf string, loaded_at timestamp")
    write_wide_files(wide, f"{scratch}/files")
    back = read_wide_files(spark, f"{scratch}/files")
    assert back.columns == wide.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def wide(spark):
    months = [datetime.date(2000 + i // 12, i % 12 + 1, 1) for i in range(50)]
    text = lambda u, c, i: f"{((c * 7 + i * 5 + u * c * i) % 23 - 10) / 4:.2f}%"
    rows = [(u, f"{p:%Y%m}", *(text(u, c, i) for c in range(6)), "0.10%", text(u, 9, i), None) for u in (1, 2) for i, p in enumerate(months) if u == 1 or i < 30]
    return spark.createDataFrame(rows, "universe_id bigint, mdate string, a string, b string, c string, d string, e string, f string, rf string, mkt_rf string, loaded_at timestamp")


def test_studies_by_start(spark, wide, scratch):
    write_wide_files(wide, f"{scratch}/files")
    starts = (None, "2002-02-01", "2004-01-01")
    got = {(r.universe_id, r.start and str(r.start)): r for r in sector.studies_by_start(read_wide_files(spark, f"{scratch}/files"), starts, k=2).collect()}
    assert got.keys() == {(1, None), (2, None), (1, "2002-02-01"), (2, "2002-02-01"), (1, "2004-01-01")}
    for start in starts:
        ranks = sector.rank_study(wide, start).toPandas()
        study = {r.universe_id: r for r in sector.spread_study_of_feed(wide, start, 2).collect()}
        for u, own in ranks.groupby("universe_id"):
            row, means = got[u, start], sorted(own["avg_rank"])
            assert row.n_months == own["n_months"].iloc[0] == row.n_obs
            assert (row.worst_mean_rank, row.best_mean_rank) == pytest.approx((sum(means[:3]) / 3, sum(means[3:]) / 3))
            assert row.mean_rank_vol == (pytest.approx(own["rank_vol"].mean()) if len(set(own["rank_vol"].dropna())) else None)
            for c in ("first_period", "last_period", "mean", "sharpe_annual", "alpha", "beta", "hac_se_beta"):
                assert row[c] == (study[u][c] if study[u][c] is None or isinstance(study[u][c], datetime.date) else pytest.approx(study[u][c]))
