"""The month and percent readers on hand-made text, odd rows included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from xsmom.functions.parsing import (
    month_is_valid,
    parse_month,
    percent_or_raise,
    strict_percent_bad,
    strict_percent_value,
    suffix_percent_bad,
    suffix_percent_value,
)

# (raw text, strict value, strict bad, suffix value, suffix bad)
CASES = [
    ("1.5%", 0.015, False, 0.015, False),
    ("  -2% ", -0.02, False, -0.02, False),
    ("1.5", 0.015, False, 1.5, False),
    ("1%5", 0.15, False, None, True),
    ("abc", None, True, None, True),
    (None, None, False, None, False),
    ("nan", None, False, None, False),
    ("NaN", None, False, None, False),
    ("", None, False, None, False),
    ("   ", None, False, None, False),
    ("12..5%", None, True, None, True),
    ("--", None, True, None, True),
    ("#N/A", None, True, None, True),
    ("n/a", None, True, None, True),
    ("1.2345%", 0.012345, False, 0.012345, False),
    ("+3%", 0.03, False, 0.03, False),
    ("1e3%", None, True, None, True),
    ("1.5%%", 0.015, False, None, True),
    ("1.5\n%", None, True, None, True),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "raw string")
    rows = df.select(
        "raw",
        strict_percent_value("raw").alias("sv"),
        strict_percent_bad("raw").alias("sb"),
        suffix_percent_value("raw").alias("xv"),
        suffix_percent_bad("raw").alias("xb"),
    ).collect()
    return {r.raw: r for r in rows}


@pytest.mark.parametrize("case", CASES, ids=[repr(c[0]) for c in CASES])
def test_percent_readers(parsed, case):
    raw, sv, sb, xv, xb = case
    r = parsed[raw]
    assert r.sv == pytest.approx(sv) if sv is not None else r.sv is None
    assert r.sb is sb
    assert r.xv == pytest.approx(xv) if xv is not None else r.xv is None
    assert r.xb is xb


def test_strict_reader_can_fail_the_job(spark):
    df = spark.createDataFrame([("abc",)], "raw string")
    with pytest.raises(Exception, match="unreadable percent text"):
        df.select(percent_or_raise("raw")).collect()


def test_month_labels(spark):
    labels = ["192607", " 200901", "1926-07", "197613", "197600", "19760", "2012123", None]
    df = spark.createDataFrame([(x,) for x in labels], "m string")
    out = {r.m: (r.p, r.ok) for r in df.select("m", parse_month("m").alias("p"), month_is_valid("m").alias("ok")).collect()}
    assert out["192607"] == (datetime.date(1926, 7, 1), True)
    assert out[" 200901"] == (datetime.date(2009, 1, 1), True)
    for bad in ["1926-07", "197613", "197600", "19760", "2012123", None]:
        assert out[bad] == (None, False)


def test_month_end(spark):
    df = spark.createDataFrame([("200902",)], "m string")
    assert df.select(F.last_day(parse_month("m"))).first()[0] == datetime.date(2009, 2, 28)
