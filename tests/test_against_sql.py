"""Each job with a DuckDB statement of its result is compared with it on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import compare_frames, duck_connection
from xsmom.plans import catalog, feeds, sector, stock
from xsmom.plans.oracles import oracle_queries


def _job(name: str):
    """The plan function computing a job, looked up among the plan modules."""
    if name == "parse_month":
        return feeds.parse_month_labels
    for module in (feeds, stock, sector, catalog):
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, folder, name):
    got = _job(name)(spark, folder).toPandas()
    want = duck_connection(folder).execute(oracle_queries()[name]).fetchdf()
    assert compare_frames(got, want) == []
