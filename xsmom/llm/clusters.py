"""Clustering vectors around centroids, exactly and without measuring every distance.

Equal-average equal-variance search: the squared distance of two vectors is at
least what their means and their deviations differ by. The centroids are sorted
by mean, and each vector looks outward from its own mean, passes over centroids
whose mean or deviation is too far off, and ends at the first whose mean alone
is. What remains is measured in whole numbers, so that the result does not
depend on the order of additions or the number of tasks.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.llm.tables import read, stored

# A component x becomes floor(SCALE * x), of at most LARGEST, so that sums of squares stay exact.
SCALE = 256
LARGEST = 1 << 20
CLUSTERS = 40
ROUNDS = 5
COLUMNS = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_components(vector: str) -> F.Column:
    """floor(SCALE * x) of each component x; a component beyond LARGEST fails the query."""
    scaled = lambda x: F.floor(x.cast("double") * SCALE)
    fits = lambda x: F.abs(x.cast("double")) * SCALE < LARGEST
    wrong = F.raise_error(F.lit(f"a component of {vector} is too large for exact sums"))
    return F.transform(vector, lambda x: F.when(fits(x), scaled(x)).otherwise(wrong).cast("int"))


def is_finite(vector: str) -> F.Column:
    """Whether a vector is there and has no null, NaN or infinite component."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good), F.lit(False))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow column of lists as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


class Centroids:
    """Centroids sorted by mean, to look up the nearest one of many vectors at a time."""

    def __init__(self, centroids: np.ndarray):
        total = centroids.sum(axis=1)
        self.number = np.lexsort((np.arange(len(total)), total))
        self.at, self.total = centroids[self.number], total[self.number]
        self.spread = self._spread(self.at, self.total)

    @staticmethod
    def _spread(x: np.ndarray, total: np.ndarray) -> np.ndarray:
        """The deviation times the number of components."""
        return np.sqrt((x.shape[1] * (x * x).sum(axis=1) - total * total).astype(float))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number and squared distance of the nearest centroid (of equally near ones the first), and how many distances were measured."""
        size, k = x.shape[1], len(self.total)
        total = x.sum(axis=1)
        spread = self._spread(x, total)
        far = np.int64(1) << 31
        best = np.full(len(x), (1 << 62) // size, np.int64)
        found = np.full(len(x), k, np.int64)
        above = np.searchsorted(self.total, total)
        below = above - 1
        live, measured = np.arange(len(x)), 0
        while len(live):
            up, down = above[live], below[live]
            to_up = np.where(up < k, self.total[np.minimum(up, k - 1)] - total[live], far)
            to_down = np.where(down >= 0, total[live] - self.total[np.maximum(down, 0)], far)
            gap = np.minimum(to_up, to_down)
            go = (gap < far) & (gap * gap <= size * best[live])  # all further means are off by more
            live, gap, rises = live[go], gap[go], (to_up < to_down)[go]
            here = np.where(rises, above[live], below[live])
            above[live] += rises
            below[live] -= ~rises
            # Rounding must not reject a centroid, hence the margin.
            bound = gap.astype(float) ** 2 + (spread[live] - self.spread[here]) ** 2
            near = bound <= size * best[live] * (1 + 1e-9) + 1
            who, here = live[near], here[near]
            distance = ((x[who] - self.at[here]) ** 2).sum(axis=1)
            number = self.number[here]
            better = (distance < best[who]) | ((distance == best[who]) & (number < found[who]))
            best[who[better]], found[who[better]] = distance[better], number[better]
            measured += len(who)
        return found, best, measured


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without any stays."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def add(batches):
        k, size = shared.value.shape
        look_up, sums = Centroids(shared.value), np.zeros((k, size + 1), np.int64)
        for batch in batches:
            x = matrix(batch["whole"], size)
            number, _, _ = look_up.nearest(x)
            np.add.at(sums, number, np.hstack([x, np.ones((len(x), 1), np.int64)]))
        held = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(list(sums[held]), pa.list_(pa.int64()))], names=["cluster", "sums"])

    sums = vectors.select("whole").mapInArrow(add, "cluster int, sums array<long>")
    rows = sums.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(F.sum("part").alias("total")).collect()
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for r in rows:
        total[r.cluster, r.place] = r.total
    held = total[:, -1] > 0
    moved = centroids.copy()
    moved[held] = total[held, :-1] // total[held, -1:]
    return moved


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, k: int = CLUSTERS, rounds: int = ROUNDS, salt: int = 2) -> DataFrame:
    """Each vector's ``cluster`` with its squared ``distance``, the sums of these, and the hash of the centroid.

    Takes part: every row whose vector has ``size`` components, all finite.
    Repeated rows count as often as they occur; a null key is like any other.
    The first centroids are the ``k`` vectors whose salted key has the smallest
    SHA-256. Each of the ``rounds`` moves every centroid to the mean of its
    vectors, rounded down. Equally near centroids: the first. With fewer than
    ``k`` vectors there are as many clusters; no vectors give no rows.

    The driver receives ``k`` rows of sums a round, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    usable = vectors.where((F.size(vector) == size) & is_finite(vector))
    whole = stored(usable.select(key, whole_components(vector).alias("whole")), "cluster-vectors")
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "whole").limit(k).collect()
    key_type = dict(whole.dtypes)[key]
    if not first:
        return spark.createDataFrame([], f"`{key}` {key_type}, {COLUMNS}")
    centroids = np.array([r.whole for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(whole, centroids)
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batches):
        look_up = Centroids(shared.value)
        for batch in batches:
            number, distance, _ = look_up.nearest(matrix(batch["whole"], size))
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(number, pa.int32()), pa.array(distance)], names=[key, "cluster", "distance"])

    assigned = stored(whole.mapInArrow(assign, f"`{key}` {key_type}, cluster int, distance long"), "cluster-assigned")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(i, total, sum(sums.values()), hashes[i]) for i, total in sums.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(key, *[c.split()[0] for c in COLUMNS.split(", ")])


def cluster_table(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of the table ``embeddings`` in 40 clusters."""
    return cluster(read(spark, folder, "embeddings"))
