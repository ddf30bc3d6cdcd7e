"""Packing documents into training sequences of a fixed length.

Shortest-pack-first over the length histogram: documents are cut into pieces
of at most the sequence length, the pieces are counted by length, and the
packing is decided on those counts alone (at most one per length, however many
documents there are). Lengths are placed longest first, each into the least
filled pack that has room. The result is a list of patterns with counts, and
each piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xsmom.llm.tables import read, stored, tidy
from xsmom.llm.wordids import word_ids

SEQUENCE = 2048
END_ID = 1
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
# Pieces that one task ranks together.
RANKED_TOGETHER = 100_000


def cut_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document's ids followed by ``end_id``: full ones first, then the rest."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        ids_of = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(ids_of.encode(text.as_py() or "") + end)
                n = len(ids) // 4
                rows += [(doc, s, min(size, n - s), zlib.crc32(ids[4 * s : 4 * (s + size)]), n) for s in range(0, n, size)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(cut), PIECES)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns as (number of packs, [(length, pieces of it), ...]) for the counts by length."""
    open_packs: dict[int, list] = defaultdict(list)  # tokens filled -> [packs, pattern]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            filled = min((f for f in open_packs if f + length <= size), default=None)
            if filled is None:
                each = min(left, size // length)
                packs, pattern, filled = left // each, [], 0
            else:
                packs, pattern = open_packs[filled].pop()
                each = 1
                if packs > left:
                    open_packs[filled].append((packs - left, pattern))
                    packs = left
                if not open_packs[filled]:
                    del open_packs[filled]
            left -= packs * each
            open_packs[filled + each * length].append((packs, [*pattern, (length, each)]))
    return [x for packs in open_packs.values() for x in packs]


def _places(patterns: list, size: int) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset, pieces a sequence) in order of rank."""
    rank: dict[int, int] = defaultdict(int)
    places: dict[int, list] = defaultdict(list)
    sequence = 0
    for packs, pattern in patterns:
        offset = 0
        for length, each in pattern:
            places[length].append((rank[length], sequence, offset, each))
            rank[length] += packs * each
            offset += length * each
        sequence += packs
    return {k: np.array(v, np.int64) for k, v in places.items()}


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with their sequence and their offset in it.

    The driver sees one count for each length, so ``size`` numbers at most.
    Ranks are dealt within buckets of pieces, so a frequent length is ranked by
    many tasks. Equal rows get places of their own; no pieces, no sequences.
    """
    pieces = stored(pieces, "pieces")
    buckets = max(1, pieces.count() // RANKED_TOGETHER)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}
    places = _places(pack_histogram(counts, size), size)
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("own", own).join(first, ["length", "bucket"]).withColumn("rank", F.col("first") + F.col("own"))

    def place(batches):
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.zeros_like(length), np.zeros_like(length)
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                row = places[int(n)][np.searchsorted(places[int(n)][:, 0], rank[at], "right") - 1]
                within = rank[at] - row[:, 0]
                sequence[at] = row[:, 1] + within // row[:, 3]
                offset[at] = row[:, 2] + within % row[:, 3] * n
            kept = [batch[c] for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """Every document's pieces with their places in sequences of ``size`` tokens.

    ``tokenizer`` is the vocabulary file, by default ``word_bpe_49k.json`` in
    the folder that TOKENIZER_DIR names. A null or empty text is the end id
    alone. Rows that repeat an id are packed as documents of their own.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_pieces(docs, tokenizer, size), size)


def pack_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` packed into sequences of 2048 tokens."""
    return packed_documents(read(spark, folder, "documents"))
