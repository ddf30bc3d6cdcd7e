"""Compaction of a streamed panel on loads made up for the test, with a stop midway and later loads."""

from __future__ import annotations

import datetime

import pytest

from xsmom.operators import ingest
from xsmom.streaming import tables

KEY = ["universe_id", "asset_id", "period"]


def test_a_task_lists_many_month_folders(spark, scratch):
    path, context = f"{scratch}/panel", spark.sparkContext
    spark.range(40).selectExpr("id", "add_months(date'2001-01-01', int(id)) as period").coalesce(1).write.partitionBy("period").parquet(path)
    context.setJobGroup("listing", "month folders")
    try:
        assert tables.read_table(spark, path, "id bigint, period date").count() == 40
        status = context.statusTracker()
        listing = min(status.getJobIdsForGroup("listing"))
        assert [status.getStageInfo(s).numTasks for s in status.getJobInfo(listing).stageIds] == [context.defaultParallelism]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
