"""Removing byte strings that occur earlier in the corpus, by sorting suffixes.

Segments that are equal as a whole are settled by their hash before. Of the
different segments around equal anchors, the suffixes of the first of each are
sorted deep and shallow: first eight bytes at a time to a small depth, each step only within
groups that still agree. What then remains has long common prefixes, and is
ordered as a blind trie does it: jump to the first place where members of a
group differ at all, and branch there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.llm.repeats import covered, first_of_equal, repeated_windows, without_repeats
from xsmom.llm.tables import read
from xsmom.llm.wordhash import mixed, raw_bytes

SIZE = 100
SHALLOW = 32


def _eights(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as numbers that sort like them."""
    return np.ndarray((max(0, len(raw) - 7),), ">u8", raw.tobytes(), strides=(1,)) if len(raw) > 7 else np.empty(0, ">u8")


def _seeds(raw: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from each position on."""
    x = _eights(raw).astype(np.uint64)
    return mixed(x[:-8] * np.uint64(0x9E3779B97F4A7C15) + x[8:])


def _split(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by (group, key) and the new group numbers in that order."""
    order = np.lexsort((key, group))
    g, k = group[order], key[order]
    new = np.zeros(len(order), bool)
    new[1:] = (g[1:] != g[:-1]) | (k[1:] != k[:-1])
    return order, np.cumsum(new)


def _ties(group: np.ndarray) -> np.ndarray:
    """Which members of sorted groups are not alone."""
    same = group[1:] == group[:-1]
    return np.r_[False, same] | np.r_[same, False] if len(group) else np.empty(0, bool)


def equal_suffixes(raw: np.ndarray, at: np.ndarray, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose ``size`` bytes also begin elsewhere in ``at``: their indices in suffix order, and their groups."""
    eights = _eights(raw)
    steps = [*range(0, size - 7, 8), *([size - 8] if size % 8 else [])]
    index, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in [s for s in steps if s < SHALLOW]:
        order, group = _split(group, eights[at[index] + depth].astype(np.uint64))
        tied = _ties(group)
        index, group = index[order][tied], group[tied]
    deep = [s for s in steps if s >= SHALLOW]
    done = []
    while len(index):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        leader = at[index[first]][np.cumsum(np.diff(group, prepend=-1) != 0) - 1]
        branch = np.full(len(index), size)
        for depth in reversed(deep):
            branch[eights[at[index] + depth] != eights[leader + depth]] = depth
        branch = np.repeat(np.minimum.reduceat(branch, first), np.diff(first, append=len(index)))
        equal = branch == size
        done.append((index[equal], leader[equal]))
        index, group, branch = index[~equal], group[~equal], branch[~equal]
        if len(index):
            order, group = _split(group, eights[at[index] + branch].astype(np.uint64))
            tied = _ties(group)
            index, group = index[order][tied], group[tied]
    return (np.concatenate([x for x, _ in done]), np.concatenate([x for _, x in done])) if done else (index, group)


def settle(rows: np.ndarray, raw: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeated windows of segments, by sorting the suffixes that begin them."""
    counts = rows["count"].astype(np.int64)
    record = np.repeat(np.arange(len(rows)), counts)
    window = np.arange(len(record)) - np.repeat(np.cumsum(counts) - counts, counts)
    index, group = equal_suffixes(raw, begins[record] + window)
    record, window = record[index], window[index]
    again = first_of_equal([group], rows["doc"][record], rows["start"][record] + window)
    return record[again], window[again]


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes of every document.

    A byte goes if it lies in 100 bytes that also start earlier: in a document
    with a smaller id, or before in the same one. Null counts as empty. Rows
    without an id are returned whole and not searched; rows that repeat an id
    must repeat its text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = repeated_windows(docs.where("doc is not null"), SIZE, raw_bytes, _seeds, settle, buckets)

    def cut(text, starts, counts):
        raw = raw_bytes(text)
        if not len(starts):
            return len(raw), 0, 0, raw.tobytes()
        gone = covered(len(raw), SIZE, starts, counts)
        return len(raw), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), raw[~gone].tobytes()

    return without_repeats(docs, runs, cut, "n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("doc", "doc_id")


def drop_repeated_strings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 100-byte strings of the table ``documents``, with a digest of what is kept."""
    out = drop_repeated_strings(read(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
