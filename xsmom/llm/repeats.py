"""Finding every window of a fixed length that occurs earlier in a corpus.

A text is a row of units (words or bytes). Of the short runs of units in a
window, the one with the smallest hash is the window's anchor, so equal windows
have equal anchors. Neighbouring windows mostly share theirs, and what they
cover together is a segment: one record stands for dozens of windows.

Every task first settles equal segments among its own records, so a passage
with very many copies sends one record from each task. Those meet by anchor. Of equal segments all but the first are repeats as a
whole. Where different segments share an anchor, which happens at the edges of
repeated passages, their units are looked up again and compared by ``settle``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xsmom.llm.tables import stored
from xsmom.llm.wordhash import CHUNK, range_hashes

RECORD = np.dtype([("anchor", "<u8"), ("segment", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "u1"), ("lead", "u1")])
MARK = "settled boolean, anchor long, doc long, start long, count long, lead long"
RUN = "doc long, start long, count long"
FLUSH = 1_000_000
LOW = np.uint64(0xFFFFFFFF)


def _smallest(x: np.ndarray, span: int) -> np.ndarray:
    """The minimum of each ``span`` consecutive values."""
    width = 1
    while 2 * width <= span:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[: len(x) - span + width], x[span - width :]) if span > width else x


def segments(units: np.ndarray, grams: np.ndarray, size: int, doc: int) -> Iterator[np.ndarray]:
    """The records of one text; ``grams`` are hashes of its short runs of units."""
    span = size - (len(units) - len(grams) + 1) + 1
    for at in range(0, len(units) - size + 1, CHUNK - size):
        part, own = units[at : at + CHUNK - 1], grams[at : at + CHUNK - 1 - (len(units) - len(grams))]
        anchor = (_smallest((own & ~LOW) | np.arange(len(own), dtype=np.uint64), span) & LOW).astype(np.int64)
        new = np.ones(len(anchor), bool)
        new[1:] = anchor[1:] != anchor[:-1]
        starts = np.flatnonzero(new)
        counts = np.diff(starts, append=len(anchor))
        out = np.empty(len(starts), RECORD)
        out["anchor"], out["doc"], out["start"], out["count"] = own[anchor[starts]], doc, starts + at, counts
        out["lead"] = anchor[starts] - starts
        out["segment"] = range_hashes(part, starts, starts + counts + size - 1)
        yield out


def _places(rows: np.ndarray, leader: np.ndarray) -> np.ndarray:
    """Which records lie elsewhere than the given ones (a repeated row of the input lies in the same place)."""
    return (rows["doc"] != leader["doc"]) | (rows["start"] != leader["start"])


def _settled_here(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` without those that have an earlier equal segment among them, and the latter."""
    order = np.argsort(rows["segment"])
    segment = rows["segment"][order]
    same = segment[1:] == segment[:-1]
    shared = np.zeros(len(rows), bool)
    shared[order] = np.r_[False, same] | np.r_[same, False] if len(rows) else False
    equal = rows[shared]
    equal = equal[np.lexsort((equal["start"], equal["doc"], equal["segment"]))]
    first = np.ones(len(equal), bool)
    first[1:] = equal["segment"][1:] != equal["segment"][:-1]
    leader = equal[first][np.cumsum(first) - 1]
    return np.concatenate([rows[~shared], equal[first]]), equal[_places(equal, leader)]


def _meet(rows: np.ndarray) -> pd.DataFrame:
    """Whole repeats (settled), and the first of each of the different segments around one anchor."""
    order = np.argsort(rows["anchor"], kind="stable")
    anchor = rows["anchor"][order]
    same = anchor[1:] == anchor[:-1]
    rows = rows[order[np.r_[False, same] | np.r_[same, False]]] if len(rows) else rows
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["segment"], rows["anchor"]))]
    first, alone = np.ones(len(rows), bool), np.ones(len(rows), bool)
    first[1:] = (rows["anchor"][1:] != rows["anchor"][:-1]) | (rows["segment"][1:] != rows["segment"][:-1])
    firsts = rows[first]
    same = firsts["anchor"][1:] == firsts["anchor"][:-1]
    alone[first] = ~(np.r_[False, same] | np.r_[same, False]) if len(firsts) else True
    again = _places(rows, firsts[np.cumsum(first) - 1])
    keep = again | (first & ~alone)
    rows, settled = rows[keep], again[keep]
    return _marks(rows, settled)


def _marks(rows: np.ndarray, settled: np.ndarray | bool) -> pd.DataFrame:
    return pd.DataFrame({"settled": settled, **{c: rows[c].astype(np.int64) for c in ("anchor", "doc", "start", "count", "lead")}})


def _buckets(rows: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """``rows`` in order of their anchors' buckets, and (bucket, from, to) of each."""
    bucket = (rows["anchor"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    return rows[order], [(int(bucket[i]), int(i), int(j)) for i, j in zip(cuts, [*cuts[1:], len(rows)])]


def repeated_windows(
    docs: DataFrame,
    size: int,
    units_of: Callable[[str], np.ndarray],
    grams_of: Callable[[np.ndarray], np.ndarray],
    settle: Callable[[np.ndarray, list[np.ndarray]], np.ndarray],
    buckets: int,
) -> DataFrame:
    """Runs of repeated windows as (doc, start, count) for ``docs`` (doc, text).

    ``settle`` gets records and the units of each, and returns which windows of
    them repeat an earlier one, as rows (record, window).
    """

    def scan(batches):
        waiting, size_ = [], 0

        def flush():
            rows, again = _settled_here(np.concatenate([np.empty(0, RECORD), *waiting]))
            rows, parts = _buckets(rows, buckets)
            out = [(b, False, rows[i:j].tobytes()) for b, i, j in parts]
            # What is settled is only passed on, dealt out evenly.
            out += [(int(again["segment"][i] % np.uint64(buckets)), True, again[i : i + 4096].tobytes()) for i in range(0, len(again), 4096)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, (pa.int64(), pa.bool_(), pa.binary()))], names=["bucket", "settled", "items"])

        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                units = units_of(text.as_py())
                if len(units) >= size:
                    for rows in segments(units, grams_of(units), size, doc):
                        waiting.append(rows)
                        size_ += len(rows)
                if size_ > FLUSH:
                    yield flush()
                    waiting, size_ = [], 0
        yield flush()

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        open_, settled = (np.frombuffer(b"".join(frame["items"][frame["settled"] == x]), RECORD) for x in (False, True))
        return pd.concat([_meet(open_), _marks(settled, True)]).astype({"settled": bool})

    marks = stored(docs.mapInArrow(scan, "bucket long, settled boolean, items binary").groupBy("bucket").applyInPandas(meet, MARK), "repeat-marks")
    disputed = marks.where("not settled").groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "count", "lead")).alias("marks"))

    def look_up(batches):
        for batch in batches:
            found: dict[int, list] = {}
            for doc, text, marks in zip(batch["doc"].to_pylist(), batch["text"], batch["marks"]):
                units = units_of(text.as_py())
                m = marks.values
                anchor, start, count, lead = (m.field(c).to_numpy() for c in ("anchor", "start", "count", "lead"))
                rows = np.zeros(len(start), RECORD)
                rows["anchor"], rows["doc"], rows["start"], rows["count"], rows["lead"] = anchor.astype(np.uint64), doc, start, count, lead
                for row, b in zip(rows, (rows["anchor"] % np.uint64(buckets)).tolist()):
                    found.setdefault(b, []).append((row.tobytes(), units[row["start"] : int(row["start"]) + int(row["count"]) + size - 1].tobytes()))
            cols = [(b, b"".join(r for r, _ in x), b"".join(u for _, u in x)) for b, x in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*cols) if cols else [[]] * 3, (pa.int64(), pa.binary(), pa.binary()))], names=["bucket", "items", "units"])

    kind = units_of("").dtype

    def decide(frame: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(frame["items"]), RECORD)
        units = np.frombuffer(b"".join(frame["units"]), kind)
        ends = np.cumsum(rows["count"].astype(np.int64) + size - 1)
        record, window = settle(rows, units, ends - rows["count"] - size + 1)
        return pd.DataFrame({"doc": rows["doc"][record], "start": rows["start"][record].astype(np.int64) + window, "count": 1})

    def runs(frame: pd.DataFrame) -> pd.DataFrame:
        out = decide(frame).sort_values(["doc", "start"])
        new = (out["doc"].diff() != 0) | (out["start"].diff() != 1)
        return out.groupby(new.cumsum()).agg(doc=("doc", "first"), start=("start", "first"), count=("count", "sum"))

    settled = docs.join(disputed, "doc").select("doc", "text", "marks").mapInArrow(look_up, "bucket long, items binary, units binary").groupBy("bucket").applyInPandas(runs, RUN)
    return marks.where("settled").select("doc", "start", "count").union(settled)


def first_of_equal(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an earlier (doc, start) has the same keys."""
    order = np.lexsort((start, doc, *keys))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    leader = order[new][np.cumsum(new) - 1]
    again = (doc[order] != doc[leader]) | (start[order] != start[leader])
    out = np.empty(len(order), bool)
    out[order] = again
    return out


def covered(n: int, size: int, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which of ``n`` units lie in one of the given runs of windows."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, np.minimum(starts, n), 1)
    np.add.at(edge, np.minimum(starts + counts + size - 1, n), -1)
    return np.cumsum(edge[:-1]) > 0


def without_repeats(docs: DataFrame, runs: DataFrame, cut: Callable[[str, np.ndarray, np.ndarray], tuple], schema: str) -> DataFrame:
    """``cut(text, starts, counts)`` of every document, as the columns of ``schema`` after ``doc``."""
    marks = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    none = np.empty(0, np.int64)

    def apply(batches):
        for batch in batches:
            rows = []
            for text, m in zip(batch["text"], batch["runs"]):
                m = m.values
                rows.append(cut(text.as_py(), *((m.field(c).to_numpy() for c in ("start", "count")) if m is not None else (none, none))))
            cols = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([batch["doc"], *(pa.array(c, kinds[x.split()[1]]) for c, x in zip(cols, schema.split(", ")))], names=["doc", *names])

    return docs.join(marks, "doc", "left").select("doc", "text", "runs").mapInArrow(apply, f"doc long, {schema}")
