"""Hard negatives for training embeddings: rows of another label that score nearly as high as the positives.

Segment summary filtering: of each segment of a vector's components its mean
and its deviation are stored. The product of two segments lies within the
product of their means plus or minus the product of their deviations, so the
summaries bound the score of two vectors. Few wide segments rule out most pairs,
more narrow ones most of the rest, and only what remains is scored, in whole
numbers.

Anchors are taken in blocks of fixed size, and every task compares a block with
its own share of the rows. It passes on no more rows for an anchor than are
wanted in the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xsmom.llm.clusters import is_finite, matrix, whole_components
from xsmom.llm.tables import new_folder, stored

# Segments of the two summaries of a vector.
SEGMENTS = (4, 16)
# Anchors that are sent to the tasks at a time, and rows that they are compared with at a time.
ANCHORS = 4096
ROWS = 1024
# What rounding may take from a bound, as a share of the product of both lengths.
MARGIN = 1e-5
NONE = np.iinfo(np.int64).min
FOUND = "anchor int, slot int, score long, id long, row long"


def summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Means, then deviations, of equally wide segments, scaled so that the products of two rows' are those of the segments."""
    parts = x.reshape(len(x), segments, -1).astype(float)
    mean = parts.sum(axis=2) / np.sqrt(parts.shape[2])
    spread = np.sqrt(np.maximum(0.0, (parts * parts).sum(axis=2) - mean * mean))
    return np.hstack([mean, spread]).astype(np.float32)


def bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest score that the summaries of two sets of vectors allow."""
    half = a.shape[1] // 2
    means, spreads = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
    spreads += MARGIN * np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1) + 1e-3
    return means - spreads, means + spreads


def _summarized(vectors: DataFrame, size: int) -> DataFrame:
    def add(batches):
        for batch in batches:
            x = matrix(batch["whole"], size)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(summary(x, s).ravel()), 2 * s).cast(pa.list_(pa.float32())) for s in SEGMENTS]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "wide", "narrow"])

    return vectors.mapInArrow(add, "row long, id long, label long, anchor boolean, whole array<int>, wide array<float>, narrow array<float>")


class Anchors:
    """A block of anchors with, for each of their slots, the scores wanted: from ``low`` to ``high``, the highest first."""

    def __init__(self, rows: list, low: np.ndarray, high: np.ndarray, same: bool, wanted: int):
        self.whole = np.array([r.whole for r in rows], float)
        self.summaries = [np.array([r[c] for r in rows], np.float32) for c in ("wide", "narrow")]
        self.label = np.array([r.label for r in rows], np.int64)
        self.row = np.array([r.row for r in rows], np.int64)
        self.low, self.high, self.same, self.wanted = low, high, same, wanted

    def search(self, batches) -> tuple[np.ndarray, ...]:
        """The best rows of ``batches`` for each anchor and slot, as the columns of FOUND."""
        slots = self.low.shape[1]
        shape = (len(self.row), slots, self.wanted)
        best = {"score": np.full(shape, NONE), "id": np.zeros(shape, np.int64), "row": np.zeros(shape, np.int64)}
        for batch in batches:
            ids = batch["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            rows, labels = batch["row"].to_numpy(), batch["label"].to_numpy()
            whole = matrix(batch["whole"], self.whole.shape[1]).astype(float)
            summaries = [batch[c].flatten().to_numpy().reshape(len(ids), -1) for c in ("wide", "narrow")]
            for at in range(0, len(ids), ROWS):
                part = order[at : at + ROWS]
                self._compare(best, ids[part], rows[part], labels[part], whole[part], [s[part] for s in summaries])
        anchor, slot, place = np.nonzero(best["score"] != NONE)
        return anchor, slot, *(best[c][anchor, slot, place] for c in ("score", "id", "row"))

    def _compare(self, best: dict, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, whole: np.ndarray, summaries: list) -> None:
        """Moves the better of some rows, sorted by id, into ``best``."""
        # A score equal to the last one found can still win by its id.
        low = np.maximum(self.low, best["score"][:, :, -1])
        a, b = np.arange(len(self.row)), np.arange(len(ids))
        open_ = (self.label[:, None] == labels) == self.same
        open_ &= self.row[:, None] != rows
        for own, other in zip(self.summaries, summaries):
            least, most = bounds(own[a], other[b])
            fits = np.zeros_like(open_)
            for s in range(low.shape[1]):
                fits |= (most >= low[a, s, None]) & (least <= self.high[a, s, None])
            open_ &= fits
            keep_a, keep_b = open_.any(axis=1), open_.any(axis=0)
            a, b, open_ = a[keep_a], b[keep_b], open_[keep_a][:, keep_b]
            if not len(a):
                return
        score = (self.whole[a] @ whole[b].T).astype(np.int64)
        n = len(b)
        ranked = score * n + np.arange(n - 1, -1, -1)  # one number for score and, among equals, the smaller id
        for s in range(low.shape[1]):
            fits = open_ & (score >= low[a, s, None]) & (score <= self.high[a, s, None])
            who = np.flatnonzero(fits.any(axis=1))
            if not len(who):
                continue
            value = np.where(fits[who], ranked[who], NONE)
            if n > self.wanted:
                value = np.partition(value, n - self.wanted, axis=1)[:, n - self.wanted :]
            column = n - 1 - value % n
            new = {"score": np.where(value == NONE, NONE, value // n), "id": ids[b][column], "row": rows[b][column]}
            both = {c: np.concatenate([best[c][a[who], s], new[c]], axis=1) for c in best}
            order = np.lexsort((both["row"], both["id"], -both["score"].astype(float)), axis=1)[:, : self.wanted]
            for c in best:
                best[c][a[who], s] = np.take_along_axis(both[c], order, axis=1)


def _search(vectors: DataFrame, anchors: Anchors) -> DataFrame:
    """The best rows of all for each anchor and slot, with their ``rank`` from 1."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def run(batches):
        found = shared.value.search(batches)
        types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, types)], names=[c.split()[0] for c in FOUND.split(", ")])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "row")
    found = vectors.select("row", "id", "label", "whole", "wide", "narrow").mapInArrow(run, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.wanted)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    block: int = ANCHORS,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels between ``low`` and ``high`` percent of the positive's score.

    The score is the inner product of floor(256 * x) over the components; the
    higher comes first, then the smaller id. The positives are the anchor's
    ``positives`` best rows of its own label, itself left out. Rows take part
    that have an id, an integer label and a vector without null, NaN or infinite
    components; shorter vectors count as filled up with zeros. Rows that repeat
    an id are rows of their own. Anchors without a positive, and positives
    without a row in range, give no rows.

    ``anchors`` selects the anchor rows. The driver and each task hold at most
    ``block`` of them at a time.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & is_finite(vector))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    size = max(1, -(-longest // SEGMENTS[-1])) * SEGMENTS[-1]
    filled = F.concat(whole_components(vector), F.array_repeat(F.lit(0), F.lit(size) - F.size(vector)))
    ready = usable.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), filled.alias("whole"))
    ready = stored(_summarized(ready, size), "negatives-summaries")

    found, schema = new_folder(spark, "negatives-found"), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(found)
    last = -1
    while own := ready.where(F.col("anchor") & (F.col("row") > last)).orderBy("row").limit(block).collect():
        last = own[-1].row
        _mine(ready, own, positives, negatives, low, high).write.mode("append").parquet(found)
    return spark.read.schema(schema).parquet(found)


def _mine(ready: DataFrame, own: list, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    every = np.full((len(own), 1), NONE + 1), np.full((len(own), 1), -(NONE + 1))
    near = _search(ready, Anchors(own, *every, True, positives)).collect()
    floor, ceiling = np.full((len(own), positives), 1), np.full((len(own), positives), 0)
    for r in near:  # whole numbers between the two shares; none between 1 and 0
        floor[r.anchor, r["rank"] - 1], ceiling[r.anchor, r["rank"] - 1] = -(-low * r.score // 100), high * r.score // 100
    pairs = ready.sparkSession.createDataFrame([(r.anchor, r["rank"] - 1, own[r.anchor].id, r.id, r.score) for r in near], "anchor int, slot int, anchor_id long, positive_id long, positive_score long")
    found = _search(ready, Anchors(own, floor, ceiling, False, negatives))
    return found.join(F.broadcast(pairs), ["anchor", "slot"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
