"""Web archives in ZIP packages: writing WARC records and reading them in place.

A package holds a WARC file whose records are compressed one by one, and an
index of their offsets, both stored as they are. So a reader needs the ZIP
directory and the index only, and then reads just the byte ranges of the
records it wants, from any store and in parallel.
"""

from __future__ import annotations

import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.llm.tables import new_folder, read, stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# Payloads from this size on are stored once and then referred to.
SHARED_FROM = 100
PACKAGE_BYTES = 256 << 20
RANGE = 32 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit names the page that holds its payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    } | ({"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"} if revisit else {})
    raw = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    z = zlib.compressobj(1, zlib.DEFLATED, 31)
    return z.compress(raw.encode() + body + b"\r\n\r\n") + z.flush()


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the payload of a compressed record."""
    head, _, body = zlib.decompress(raw, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_package(out, records: Iterator[bytes]) -> None:
    """A ZIP package of ``records`` with their index, written front to back."""
    index, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        with z.open(DATA, "w", force_zip64=True) as f:
            for raw in records:
                f.write(raw)
                index.append(json.dumps({"offset": at, "length": len(raw)}))
                at += len(raw)
        with z.open(INDEX, "w", force_zip64=True) as f:
            f.write("\n".join(index).encode())


def members(file) -> dict[str, tuple[int, int]]:
    """Where the content of each stored member lies: name -> (offset, size).

    Reads the end of the file, the central directory (in its ZIP64 form where
    the sizes ask for it) and each member's own header.
    """
    def part(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = part(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = part(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        count, length, start = struct.unpack_from("<QQQ", part(struct.unpack_from("<Q", locator, 8)[0], 56), 32)
    directory, at, found = part(start, length), 0, {}
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_note, header = (struct.unpack_from(f, directory, at + o)[0] for f, o in (("<H", 10), ("<I", 20), ("<I", 24), ("<H", 28), ("<H", 30), ("<H", 32), ("<I", 42)))
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            tag, n = struct.unpack_from("<HH", extra)
            if tag == 1:  # the fields that do not fit, in this order
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            n_name_own, n_extra_own = struct.unpack("<HH", part(header + 26, 4))
            found[name] = (header + 30 + n_name_own + n_extra_own, packed)
        at += 46 + n_name + n_extra + n_note
    return found


def _opened(path: str):
    store, at = FileSystem.from_uri(path)
    return store.open_input_file(at)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Packages of all pages below ``folder``; returns their paths.

    Of equal payloads of at least 100 bytes, that of the smallest page_id is
    stored and the others refer to it. A task that runs again writes new files,
    and only those of finished tasks are returned.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = rows.where(F.octet_length("html") >= SHARED_FROM).groupBy("digest").agg(F.min("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared.select("digest", "holder"), "digest", "left").select("page_id", "url", "html", "digest", F.when(F.col("holder") != F.coalesce("page_id", F.lit(-1)), F.col("holder")).alias("refers_to"))

    def write(batches):
        def records():
            for batch in batches:
                for page, url, text, digest, refers in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                    yield record(page.as_py(), url.as_py(), text.as_py().encode(), digest.as_py(), refers.as_py())

        def some(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
            size = len(first)
            yield first
            while size < PACKAGE_BYTES and (raw := next(rest, None)) is not None:
                size += len(raw)
                yield raw

        rest = records()
        while (first := next(rest, None)) is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            store, at = FileSystem.from_uri(path)
            store.create_dir(at.rpartition("/")[0])
            with store.open_output_stream(at) as out:
                write_package(out, some(first, rest))
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    return stored(rows.mapInArrow(write, "path string"), "archive-paths")


def read_archives(paths: DataFrame) -> DataFrame:
    """A row for each record of the packages: page_id, payload size and digest, type, and the page it refers to.

    Digests of stored payloads are computed from what was read.
    """

    def ranges(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                with _opened(path) as f:
                    found = members(f)
                    start = found[DATA][0]
                    f.seek(found[INDEX][0])
                    lines = [json.loads(x) for x in f.read(found[INDEX][1]).splitlines()]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(lines)), pa.array([start + x["offset"] for x in lines], pa.int64()), pa.array([x["length"] for x in lines], pa.int64())], names=["path", "offset", "length"])

    def fetch(batches):
        name, file = None, None
        for batch in batches:
            rows = []
            for path, at, n in zip(*(batch[c].to_pylist() for c in ("path", "offset", "length"))):
                if path != name:
                    name, file = path, _opened(path)
                file.seek(at)
                head, payload = parse(file.read(n))
                page = head["WARC-Record-ID"][len("<urn:page:") : -1]
                refers = head.get("WARC-Refers-To")
                digest = head["WARC-Payload-Digest"].partition(":")[2] if refers else sha256(payload).hexdigest()
                rows.append((int(page) if page else None, int(head["WARC-Payload-Length"]), digest, head["WARC-Type"], int(refers[len("<urn:page:") : -1]) if refers else None))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    found = paths.mapInArrow(ranges, "path string, offset long, length long")
    spread = found.repartition("path", F.floor(F.col("offset") / RANGE)).sortWithinPartitions("path", "offset")
    return spread.mapInArrow(fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``pages`` written to archives in the shared folder and read back."""
    return read_archives(write_archives(read(spark, folder, "pages"), new_folder(spark, "archives")))
