"""Reading the raw feeds and writing the clean tables.

All paths are arguments. Tables are Parquet: ``read_table(spark, base, name)``
reads ``{base}/{name}.parquet``. Clean panels are written partitioned by
universe so that a study of one universe reads only its own files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.session import checkpoint_dir

# Texts survive in CSV files as they are, also with commas, quotes, line breaks and outer white space.
CSV_TEXT = {"quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Columns of the wide sector feed that are not sectors.
WIDE_NON_ASSET_COLUMNS = ("universe_id", "mdate", "rf", "mkt_rf", "loaded_at")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's own tables, below the checkpoint folder that all executors share.

    Without such a setting only a local session gets one, in the machine's temporary folder.
    """
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix=f"{name}-")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work folder and read again, so that several passes over it do not compute it anew."""
    path = f"{work_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_returns_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide return CSV with a header, every column as text.

    No schema inference pass is made: the percent parsers read the text.
    """
    return spark.read.option("header", True).option("inferSchema", False).options(**CSV_TEXT).csv(path)


def read_wide_feed_csv(spark: SparkSession, path: str, universe_id: int, rf: str = "Rf", mkt_rf: str = "MktRf") -> DataFrame:
    """A wide return CSV of one universe in the shape of the wide sector feed.

    The file has a column ``mdate``, the factor columns named by ``rf`` and
    ``mkt_rf``, and a column for each sector. It carries no load time.
    """
    wide = read_returns_csv(spark, path).withColumnsRenamed({rf: "rf", mkt_rf: "mkt_rf"})
    return wide.select(F.lit(universe_id).cast("long").alias("universe_id"), "*", F.lit(None).cast("timestamp").alias("loaded_at"))


def write_wide_files(wide: DataFrame, folder: str, rf: str = "Rf", mkt_rf: str = "MktRf") -> None:
    """Write a wide feed as CSV files with a header, in a folder for each universe.

    A file has a column ``mdate``, one for each asset, then the factors. A
    universe holds a row for each month, so one task writes one file.
    """
    named = {"rf": rf, "mkt_rf": mkt_rf}
    columns = ["universe_id", "mdate", *asset_columns(wide), *named]
    rows = wide.select(*columns).withColumnsRenamed(named).repartition("universe_id")
    rows.write.partitionBy("universe_id").option("header", True).options(**CSV_TEXT).csv(folder)


def read_wide_files(spark: SparkSession, folder: str, rf: str = "Rf", mkt_rf: str = "MktRf") -> DataFrame:
    """Wide CSV files, in a folder ``universe_id=...`` each, in the shape of the wide sector feed.

    The files share one header, with any number of asset columns. They carry no load time.
    """
    wide = read_returns_csv(spark, folder).withColumnsRenamed({rf: "rf", mkt_rf: "mkt_rf"})
    columns = [c for c in wide.columns if c != "universe_id"]
    return wide.select(F.col("universe_id").cast("long").alias("universe_id"), *columns, F.lit(None).cast("timestamp").alias("loaded_at"))


def asset_columns(wide: DataFrame, exclude: Sequence[str] = WIDE_NON_ASSET_COLUMNS) -> list[str]:
    """Asset columns of a wide return table, in table order."""
    skip = set(exclude)
    return [c for c in wide.columns if c not in skip]


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = ("universe_id",), mode: str = "overwrite") -> None:
    """Write a table partitioned by the given columns.

    Rows are first clustered by the partition columns so that each task writes
    few files; a very large partition is split over several tasks.
    """
    cols = list(partition_by)
    (df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols).parquet(path))


def write_csv_by_universe(df: DataFrame, path: str, order_by: Sequence[str] = ("period",)) -> None:
    """Write one header-carrying CSV file set per universe, rows in order.

    The universe goes into the folder name (``universe_id=...``); inside it the
    rows are sorted by ``order_by``. A universe's matrix is at most one row
    per month, so one task per universe holds a bounded amount of data.
    """
    (
        df.repartition("universe_id")
        .sortWithinPartitions("universe_id", *order_by)
        .write.mode("overwrite")
        .partitionBy("universe_id")
        .option("header", True)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a small result as CSV with a header row, ordered if asked."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("header", True).csv(path)
