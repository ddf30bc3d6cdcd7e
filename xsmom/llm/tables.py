"""Reading input tables and keeping intermediate ones where all executors see them."""

from __future__ import annotations

import ctypes
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.session import checkpoint_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the session's shared checkpoint folder.

    A session without one (a single machine, as in tests) gets a local
    checkpoint folder first.
    """
    base = checkpoint_dir(spark)
    if not base:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="llm-"))
        base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    This cuts the lineage: what was computed survives the loss of executors
    and is not computed again by later readers.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows of a few numbers each that every executor can hold.
FEW = 1_000_000


def few(df: DataFrame, limit: int = FEW) -> DataFrame:
    """``df``, a stored table of a few numbers a row, to be sent to all executors in a join if it has at most ``limit`` rows.

    The other side, such as texts, then stays where it is. A larger table is
    joined as Spark sees fit.
    """
    return F.broadcast(df) if df.count() <= limit else df


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function of record batches, that hands freed memory back to the system when it ends.

    Python workers stay for later tasks. What they have freed but still hold
    would otherwise add to what the executor needs for the steps that follow.
    """

    def run(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return run
