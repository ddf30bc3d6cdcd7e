"""Removing passages of words that occur earlier in the corpus, by seed and extend.

Anchors of eight words are the seeds. Where they agree but the surroundings
differ, matches are extended word by word to the left and to the right, and
stretches of 20 words or more are repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.llm.repeats import covered, first_of_equal, repeated_windows, without_repeats
from xsmom.llm.tables import read
from xsmom.llm.wordhash import raw_bytes, windows, word_edges, word_hashes

SIZE = 20
SEED = 8


def _words(text: str | None) -> np.ndarray:
    return word_hashes(raw_bytes(text))


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """A number for each distinct combination of keys."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def extend(rows: np.ndarray, units: np.ndarray, begins: np.ndarray, size: int = SIZE, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Repeated windows of segments around equal seeds.

    Segments stay in one class as long as they agree, one word further with
    each step. A window is the same as another if both the classes of its part
    to the left of the seed and of that to the right agree.
    """
    reach = size - seed
    at = begins + rows["lead"]  # the seed
    ends = begins + rows["count"] + size - 1
    blank = units.max(initial=np.uint64(0)) if len(units) else np.uint64(0)
    left, right = [_numbered(rows["anchor"])], [_numbered(rows["anchor"])]
    for d in range(1, reach + 1):
        for sides, pos in ((left, at - d), (right, at + seed - 1 + d)):
            inside = (pos >= begins) & (pos < ends)
            word = np.where(inside, units[np.clip(pos, 0, len(units) - 1)], blank)
            sides.append(_numbered(word, inside, sides[-1]))
    found = []
    for d in range(reach + 1):  # windows that begin d words before the seed
        window = rows["lead"].astype(np.int64) - d
        own = np.flatnonzero((window >= 0) & (window < rows["count"]))
        again = first_of_equal([left[d][own], right[reach - d][own]], rows["doc"][own], rows["start"][own] + window[own])
        found.append((own[again], window[own][again]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def drop_repeated_passages(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """doc_id, n_words, n_removed and the ``kept`` words (joined by a space, UTF-8) of every document.

    A word goes if it lies in ``size`` consecutive words that also start
    earlier: in a document with a smaller id, or before in the same one.
    Null counts as empty. Rows without an id are returned whole and not
    searched; rows that repeat an id must repeat its text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = repeated_windows(docs.where("doc is not null"), size, _words, lambda h: windows(h, SEED), extend, buckets)

    def cut(text, starts, counts):
        raw = raw_bytes(text)
        first, last = word_edges(raw)
        gone = covered(len(first), size, starts, counts) if len(starts) else np.zeros(len(first), bool)
        whole = raw.tobytes()
        return len(first), int(gone.sum()), b" ".join(whole[i:j] for i, j in zip(first[~gone].tolist(), last[~gone].tolist())) if gone.any() else b" ".join(whole.split())

    return without_repeats(docs, runs, cut, "n_words long, n_removed long, kept binary").withColumnRenamed("doc", "doc_id")


def drop_repeated_passages_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 20-word passages of the table ``documents``, with a digest of what is kept."""
    out = drop_repeated_passages(read(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
