"""Exact deduplication with disk-backed streaming state.

Documents are reduced to fingerprints, which a stream folds into one state row
for each digest: how many documents have it, and the identifier and content
locator of the one to keep. The state never expires and lies in RocksDB, so it
may outgrow memory; it is summed up in every task before it is shuffled, so a
text with very many copies is no hot spot. Digests that occur more than once
are then checked on the full bytes, and texts that only share a digest are
told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.llm.tables import new_folder, read, stored

# State in RocksDB: changes are saved instead of whole copies, and no space is
# set aside for logs, as there is a store for every shuffle partition.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_space(text: Column | str) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def fingerprints(docs: DataFrame, digest: Callable[[Column], Column] = sha256, key: str | None = None) -> DataFrame:
    """One narrow row for each document: identifier, locator, length, digest, SHA-256 and row number (``key`` if given)."""
    row = F.col(key) if key else F.monotonically_increasing_id()
    return docs.select(
        "doc_id",
        F.input_file_name().alias("locator"),
        F.length(F.coalesce("text", F.lit(""))).alias("points"),
        without_space(F.col("text")).alias("bare"),
        row.alias("row"),
    ).select("doc_id", "locator", "points", digest(F.col("bare")).alias("digest"), sha256(F.col("bare")).alias("text_sha256"), "row")


def _best() -> Column:
    """The document to keep: most code points, then smallest identifier."""
    return F.min(F.struct((-F.col("points")).alias("less"), "doc_id", "row", "locator"))


def update_groups(spark: SparkSession, incoming: str, groups: str, progress: str) -> None:
    """Folds the fingerprint files that are new in ``incoming`` into the groups by digest.

    Each batch writes the groups it changed to a folder of its own below
    ``groups``, replacing what an interrupted attempt left there. A later call
    with the same ``progress`` folder goes on from the stored state.
    """
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    for key, value in STATE.items():
        session.conf.set(key, value)
    stream = session.readStream.schema(spark.read.parquet(incoming).schema).parquet(incoming)
    changed = stream.groupBy("digest").agg(_best().alias("keep"), F.count("*").alias("group_size"))

    def write(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("overwrite").parquet(f"{groups}/part={number}")

    query = changed.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", progress).trigger(availableNow=True).start()
    query.awaitTermination()


def read_groups(spark: SparkSession, groups: str) -> DataFrame:
    """The latest state of every digest."""
    latest = F.max_by(F.struct("keep", "group_size"), "batch").alias("s")
    return spark.read.parquet(groups).groupBy("digest").agg(latest).select("digest", "s.keep", "s.group_size")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256, key: str | None = None) -> DataFrame:
    """For every document, the copy that stays and the size of its group.

    Texts are equal when identical without ASCII white space. Rows that repeat
    an identifier are documents of their own, of which one stays. No rows give
    no rows. ``key`` names a column that numbers the rows, to be returned too.
    """
    spark = docs.sparkSession
    incoming, groups, progress = (new_folder(spark, f"exact-{x}") for x in ("fingerprints", "groups", "progress"))
    prints = fingerprints(docs, digest, key)
    prints.write.parquet(incoming)
    rows = spark.read.schema(prints.schema).parquet(incoming)
    if rows.isEmpty():
        return _result(rows.withColumns({"keep": F.struct("doc_id", "row"), "group_size": F.lit(0)}), key)
    update_groups(spark, incoming, groups, progress)
    grouped = rows.join(read_groups(spark, groups), "digest")
    texts = docs.select(F.col("doc_id").alias("id"), F.input_file_name().alias("file"), "text")
    hits = grouped.where("group_size > 1").select("digest", "doc_id", "locator")
    full = hits.join(texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("file") == F.col("locator"))).select("digest", "doc_id", "locator", without_space("text").alias("bare"))
    clashes = stored(full.groupBy("digest").agg(F.min("bare").alias("a"), F.max("bare").alias("b")).where("a <> b").select("digest"), "exact-clashes")
    if clashes.isEmpty():
        return _result(grouped, key)
    apart = rows.join(clashes, "digest", "left_semi")
    by_text = apart.groupBy("digest", "text_sha256").agg(_best().alias("keep"), F.count("*").alias("group_size"))
    return _result(grouped.join(clashes, "digest", "left_anti"), key).unionByName(_result(apart.join(by_text, ["digest", "text_sha256"]), key))


def _result(grouped: DataFrame, key: str | None) -> DataFrame:
    return grouped.select("doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("group_size").cast("long").alias("group_size"), (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", *([F.col("row").alias(key)] if key else []))


def exact_duplicates_table(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among the whole texts of the table ``documents``."""
    return exact_duplicates(read(spark, folder, "documents"))
