"""Parquet tables updated in place, one month partition at a time.

A streamed batch of loads mostly concerns the newest month, plus a few late
or revised cells of older months. The tables here are partitioned by
``period`` so that merging a batch rewrites only the months it touches. A
merge keeps, for every key, the greatest row under a fixed order; the order
is total, so merging is idempotent and independent of batch boundaries and
arrival order, and a replayed batch changes nothing.

Merged months are first written to a staging folder of the batch and then
swapped in with dynamic partition overwrite, so a job never overwrites files
it is still reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTITION = "period"
FILE = "_file"
COMPACTION = "compaction"
# Setting for the number of tasks that list the folders of a table.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Size that the files of a month are brought to.
FILE_BYTES = 128 << 20
# Size of the arrived files that one batch of a stream takes.
BATCH_BYTES = 1 << 30


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A month-partitioned table read with its declared schema (the partition column included).

    Each task lists many of the month folders. Spark would start one for every
    folder, which takes longer than the listing.
    """
    before = spark.conf.get(LISTING, None)
    spark.conf.set(LISTING, str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(schema).parquet(path)
    finally:
        if before is None:
            spark.conf.unset(LISTING)
        else:
            spark.conf.set(LISTING, before)


def arriving_files(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``source`` as a stream, oldest first.

    A batch rewrites every month it touches, so it takes all files that have
    arrived, up to ``BATCH_BYTES``, unless their number is limited.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def touched_months(updates: DataFrame) -> list:
    """The distinct months of a batch; at most one per calendar month, a small list."""
    return [r[0] for r in updates.select(PARTITION).distinct().collect()]


def rewrite_months(spark: SparkSession, path: str, rows: DataFrame, batch_id: int | str, sort_by: Sequence[str] = ()) -> None:
    """Replace the month partitions present in ``rows`` with ``rows``; other months stay.

    The rows are staged under ``{path}_staging/batch={batch_id}`` first, then
    written with dynamic partition overwrite.
    A complete staged copy of the same batch is left by a stop while months were
    being replaced; the replay finishes from it, as the table may lack them.
    """
    staging = _staging(path, batch_id)
    own = not _is_pending(spark, staging)
    if own:
        rows.write.mode("overwrite").parquet(staging)
    finish_rewrite(spark, path, batch_id, sort_by, own)


def _staging(path: str, batch_id: int | str) -> str:
    return f"{path.rstrip('/')}_staging/batch={batch_id}"


def _is_pending(spark: SparkSession, staging: str) -> bool:
    """Whether a staged copy is complete and not yet known to be in place."""
    return table_exists(spark, f"{staging}/_SUCCESS") and not table_exists(spark, f"{staging}/_DONE")


def finish_rewrite(spark: SparkSession, path: str, batch_id: int | str, sort_by: Sequence[str] = (), own: bool = False) -> None:
    """Put the complete staged months of a batch in place, if there are any.

    A staged copy of this run (``own``) is removed afterwards, one that an
    earlier run left is marked as done.
    """
    staging = _staging(path, batch_id)
    if not _is_pending(spark, staging):
        return
    staged = spark.read.parquet(staging)
    # Rows that were given a file of their month keep to it.
    out = staged.repartition(PARTITION, FILE).drop(FILE) if FILE in staged.columns else staged.hint("rebalance", PARTITION)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )
    if own:
        remove_own_folder(spark, staging)
    else:
        done, fs = _fs_path(spark, f"{staging}/_DONE")
        fs.create(done, True).close()


def merge_greatest(
    spark: SparkSession,
    path: str,
    schema: str,
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    batch_id: int | str,
) -> list:
    """Merge ``updates`` into the table, keeping per key the first row under ``order``.

    Returns the months that were rewritten.
    """
    months = touched_months(updates)
    if not months:
        return []
    if _is_pending(spark, _staging(path, COMPACTION)):
        finish_rewrite(spark, path, COMPACTION, key)
    cols = [f.split()[0] for f in schema.split(",")]
    fresh = updates.select(*cols)
    if table_exists(spark, path):
        current = read_table(spark, path, schema).where(F.col(PARTITION).isin(months)).select(*cols)
        fresh = current.unionByName(fresh)
    w = Window.partitionBy(*key).orderBy(*order)
    merged = fresh.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    rewrite_months(spark, path, merged, batch_id, sort_by=list(key))
    return months


def month_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Per month: how many files hold its rows, and their size in ``bytes``."""
    files = read_table(spark, path, schema).select(PARTITION, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def compact_months(spark: SparkSession, path: str, schema: str, key: Sequence[str], file_bytes: int = FILE_BYTES) -> list:
    """Rewrite the months that are held in more files than their size calls for; returns these months.

    Rows are dealt to the files by key. The months are staged whole before any
    is replaced. After a stop midway the next merge or compaction first puts the
    staged months in place, so no row is lost or doubled. No merge may run at
    the same time.
    """
    finish_rewrite(spark, path, COMPACTION, key)
    wanted = F.ceil(F.col("bytes") / file_bytes)
    scattered = month_files(spark, path, schema).where(F.col("files") > wanted).select(PARTITION, wanted.alias("_wanted"))
    months = [r[0] for r in scattered.collect()]
    if months:
        rows = read_table(spark, path, schema).where(F.col(PARTITION).isin(months)).join(F.broadcast(scattered), PARTITION)
        rows = rows.withColumn(FILE, F.pmod(F.xxhash64(*key), F.col("_wanted"))).drop("_wanted")
        rewrite_months(spark, path, rows, COMPACTION, sort_by=key)
    return months
