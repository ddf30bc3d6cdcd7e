"""What the writing jobs leave on disk, and studies of a wide CSV file.

The returns are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime
import glob
import os
from statistics import mean, stdev

import pytest

from xsmom.operators import ingest
from xsmom.plans import feeds, sector, stock
from xsmom.sources.tables import read_wide_feed_csv

SECTORS = [f"s{i:02d}" for i in range(30)]
MONTHS = [f"{2000 + i // 12}{i % 12 + 1:02d}" for i in range(30)]


def _value(i: int, a: int) -> str:
    return f"{((a * a * 7 + i * i * (a + 3)) % 23 - 11) / 4:.2f}%"


def _rows(spark, name: str, rows: list, schema: str, folder: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def data(spark, scratch):
    """Feeds of one stock and one sector universe with the same returns, and one unreadable month each."""
    at = datetime.datetime(2003, 1, 1)
    months = [*MONTHS, "2000-1"]
    _rows(spark, "stock_returns", [(1, a, m, _value(i, a), "f", at) for i, m in enumerate(months) for a in range(30)],
          "universe_id long, asset_id long, mdate string, ret string, source string, loaded_at timestamp", scratch)
    _rows(spark, "factor_returns", [(1, m, "0.1%", _value(i, 50), at) for i, m in enumerate(months)],
          "universe_id long, mdate string, rf string, mkt_rf string, loaded_at timestamp", scratch)
    _rows(spark, "sector_returns_wide", [(1, m, *[_value(i, a) for a in range(30)], "0.1%", _value(i, 50), at) for i, m in enumerate(months)],
          f"universe_id long, mdate string, {', '.join(f'{s} string' for s in SECTORS)}, rf string, mkt_rf string, loaded_at timestamp", scratch)
    return scratch


def _csv(folder: str) -> list[list[str]]:
    """The lines of a CSV file set in order, its header once."""
    lines: list[list[str]] = []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(path, newline="") as f:
            part = list(csv.reader(f))
        lines += part if not lines else part[1:]
    return lines


def test_load_jobs_write_the_same_tables_again(spark, data):
    out = f"{data}/out"
    for _ in range(2):
        counts = feeds.write_stock_ingest(spark, data, out).first()
        feeds.write_factor_ingest(spark, data, out)
        feeds.write_sector_ingest(spark, data, out)
        stock.write_long_short_study(spark, data, out)
        sizes = {n: spark.read.parquet(f"{out}/{n}").count() for n in ("stock_panel", "stock_quarantine", "factors", "factor_quarantine", "sector_panel", "sector_quarantine")}
        assert sizes == {"stock_panel": 900, "stock_quarantine": 30, "factors": 30, "factor_quarantine": 1, "sector_panel": 900, "sector_quarantine": 1}
        assert counts.cells_written == 900
        assert spark.read.parquet(f"{out}/long_short_study").collect() == stock.long_short_study(spark, data).collect()


def test_rank_study_files(spark, data):
    sector.write_rank_study_files(spark, data, f"{data}/out")
    for name in ("signal_matrix", "rank_matrix"):
        lines = _csv(f"{data}/out/{name}/universe_id=1")
        assert lines[0] == ["period", *SECTORS]
        assert [x[0] for x in lines[1:]] == [f"{m[:4]}-{m[4:]}-01" for m in MONTHS[12:]]
    # The signal of the 13th month is the mean of the twelve before it.
    want = mean(float(_value(i, 4)[:-1]) / 100 for i in range(12))
    assert float(_csv(f"{data}/out/signal_matrix/universe_id=1")[1][5]) == pytest.approx(want)
    ranks = [[int(x) for x in line[1:]] for line in lines[1:]]
    averages = _csv(f"{data}/out/average_rank")
    assert averages[0] == ["universe_id", "asset", "asset_ord", "avg_rank"]
    assert [(r[1], pytest.approx(float(r[3]))) for r in averages[1:]] == [(s, mean(r[i] for r in ranks)) for i, s in enumerate(SECTORS)]
    moves = sector.sector_rank_volatility(spark, data).first()
    assert moves.n_assets == 30 and moves.mean_rank_vol == pytest.approx(mean(stdev(r[i] for r in ranks) for i in range(30)))


def test_studies_of_a_csv_file(spark, data):
    path = os.path.join(data, "returns.csv")
    with open(path, "w", newline="") as f:
        out = csv.writer(f)
        out.writerow(["mdate", *SECTORS, "Rf", "MktRf"])
        out.writerows([m, *[_value(i, a) for a in range(30)], "0.1%", _value(i, 50)] for i, m in enumerate(MONTHS))
    wide = read_wide_feed_csv(spark, path, 1)
    assert sector.rank_study(wide).select("asset", "avg_rank", "in_best").collect() == sector.rank_stability_study(spark, data).select("asset", "avg_rank", "in_best").collect()
    whole, late = (sector.spread_study_of_feed(wide, start).first() for start in (None, "2001-07-01"))
    assert whole == sector.sector_long_short_study(spark, data).first()
    assert (whole.n_obs, late.n_obs, late.first_period) == (18, 12, datetime.date(2001, 7, 1))
    assert {r.n_months for r in sector.rank_study(wide, "2001-07-01").collect()} == {12}
