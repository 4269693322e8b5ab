"""WARC archives of web pages: a writer that stores equal payloads once, and a salvage reader.

The writer gives each record its own gzip member; the reader also takes members with several
records, which it holds in memory one member at a time. It checks every record it meets:
the member's checksum, the version line, the lengths and the payload digest. When a check
fails it searches for the next member or version line that opens a valid record, goes on
there, and reports the skipped bytes as a gap, so one damaged record costs no other.

Files are opened through pyarrow's file systems, so the folder must be reachable by them
from every executor. A task writes under new names and only finished tasks list their files;
what a lost executor leaves behind is never read.

Null ``html`` is an empty payload, a null ``url`` leaves out the target, and a null
``page_id`` stays null. Rows repeated in full give equal records.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from hashlib import sha1
from io import BytesIO
from itertools import chain, islice
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.llm.joins import join_hot_keys
from wordcell.llm.text import utf8
from wordcell.operators.partitioning import default_parallelism
from wordcell.session import scratch_path
from wordcell.sources.warehouse import read_table

FILE_BYTES = 32 << 20
_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_CANDIDATE = re.compile(re.escape(_MEMBER) + b"|" + re.escape(_VERSION))
_END = b"\r\n\r\n"
_BLOCK = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """A valid record, or with a ``problem`` the bytes that hold none. What lies in a gzip member has the
    member's ``start`` and ``end``."""

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int = 0
    problem: str | None = None


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, revisits: str | None, date: str) -> bytes:
    """An uncompressed record. With ``revisits``, the id of an equal record, it holds only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if revisits is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        headers.append(f"WARC-Target-URI: {''.join(url.split())}")
    if revisits is not None:
        headers += [f"WARC-Refers-To: <urn:page:{revisits}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(headers).encode() + _END + block + _END


class CutOff(ValueError):
    """The data end before the record does."""


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int, int]:
    """Headers, payload, the full payload's length and the record's own length. Raises ValueError if a check fails."""
    head = data.find(_END, at)
    if not data.startswith(_VERSION, at):
        raise ValueError("no version line")
    if head < 0:
        raise CutOff("cut off") if len(data) - at < _BLOCK else ValueError("endless header")
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if b"\0" in data[at:head] or not all(":" in line for line in lines):
        raise ValueError("damaged header")
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = head + len(_END) + int(headers["content-length"])
    if len(data) < end + len(_END):
        raise CutOff("cut off")
    if data[end : end + len(_END)] != _END:
        raise ValueError("wrong content length")
    block = data[head + len(_END) : end]
    payload, full = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
        declared = [line.split(b":")[1] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
        full = int(declared[0]) if declared and declared[0].strip().isdigit() else len(payload)
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and stated.startswith("sha1:") and stated[5:] != digest(payload):
        raise ValueError("wrong payload digest")
    return headers, payload, full, end + len(_END) - at


class _Window:
    """Bytes of a file from a moving start, read in blocks. They begin at ``at`` in ``data`` and are only moved
    to read on, so that going through them takes time in proportion to their number."""

    def __init__(self, file: BinaryIO) -> None:
        self.file, self.start, self.data, self.at, self.ended = file, 0, b"", 0, False

    def __len__(self) -> int:
        return len(self.data) - self.at

    def more(self) -> bool:
        block = b"" if self.ended else self.file.read(max(_BLOCK, len(self)))
        self.ended = not block
        if block:
            self.data, self.at = self.data[self.at :] + block, 0
        return bool(block)

    def drop(self, n: int) -> None:
        self.start, self.at = self.start + n, self.at + n


def _inflated(window: _Window) -> tuple[bytes, int]:
    """The content and the length of the gzip member that the window begins with."""
    unzip, out, used = zlib.decompressobj(31), [], 0
    while not unzip.eof:
        if used == len(window) and not window.more():
            raise ValueError("cut off")
        piece = window.data[window.at + used : window.at + used + _BLOCK]
        try:
            out.append(unzip.decompress(piece))
        except zlib.error as error:
            raise ValueError("damaged member") from error
        if not out[0].startswith(_VERSION[: len(out[0])]):
            raise ValueError("no version line")
        used += len(piece)
    return b"".join(out), used - len(unzip.unused_data)


def _next_records(window: _Window) -> tuple[Iterator[Record], int]:
    """The record that the window begins with, or all records and gaps of a gzip member, and their length."""
    start = window.start
    if window.data.startswith(_MEMBER, window.at):
        data, length = _inflated(window)
        inside = read_records(BytesIO(data))
        opening = list(islice(inside, 2))  # after a gap comes a record or the end
        if all(r.problem for r in opening):
            raise ValueError(opening[0].problem if opening else "no record")
        return (replace(r, start=start, end=start + length) for r in chain(opening, inside)), length
    if window.data.startswith(_VERSION, window.at):
        while True:
            try:
                headers, payload, full, length = parse_record(window.data, window.at)
                break
            except CutOff:
                if not window.more():
                    raise
    else:
        raise ValueError("no record")
    return iter([Record(start, start + length, headers, payload, full)]), length


def _skip_to_candidate(window: _Window) -> None:
    """Move on to the next place where a member or a version line begins, or to the end."""
    window.drop(1)
    while True:
        found = _CANDIDATE.search(window.data, window.at)
        window.drop(found.start() - window.at if found else max(0, len(window) - len(_VERSION) + 1))
        if found:
            return
        if not window.more():
            window.drop(len(window))
            return


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The valid records of an archive, compressed or not, and the gaps between them, in order."""
    window = _Window(file)
    gap = None
    while len(window) >= len(_VERSION) or window.more() or len(window):
        try:
            records, length = _next_records(window)
        except ValueError as error:
            gap = gap or Record(window.start, window.start, problem=str(error))
            _skip_to_candidate(window)
            continue
        if gap:
            gap.end = window.start
            yield gap
            gap = None
        yield from records
        window.drop(length)
    if gap:
        gap.end = window.start
        yield gap


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages (page_id, url, html, revisits)`` and return the archives' ``path``.
    Rows whose ``revisits`` is not null are stored as references to that page."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        out, paths = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() >= file_bytes:
                    if out is not None:
                        out.close()
                    name = f"{uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                    paths.append(f"{folder}/{name}")
                revisits = None if row["revisits"] is None else str(row["revisits"])
                member = zlib.compressobj(3, zlib.DEFLATED, 31)
                data = record_bytes(row["page_id"], row["url"], utf8(row["html"]), revisits, date)
                out.write(member.compress(data) + member.flush())
        if out is not None:
            out.close()
        yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

    written = pages.select("page_id", "url", "html", "revisits").mapInArrow(write, "path string")
    listing = f"{folder}/_archives"
    written.write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record and every gap of the archives at ``path``.

    ``problem`` is null for records. A gap has only its ``path``, ``start``, ``end`` and the
    ``problem`` that its first bytes had."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            files, name = FileSystem.from_uri(path)
            with files.open_input_stream(name, compression=None) as file:
                rows, size = [], 0
                for r in read_records(file):
                    rows.append(
                        {"path": path, "start": r.start, "end": r.end, "problem": r.problem, "headers": list(r.headers.items()),
                         "payload": r.payload, "payload_bytes": r.payload_bytes}
                    )
                    size += len(r.payload)
                    if size > 4 << 20 or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        {"path": pa.string(), "start": pa.int64(), "end": pa.int64(), "problem": pa.string(),
         "headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary(), "payload_bytes": pa.int64()}
    )
    columns = "path string, start long, end long, problem string, headers map<string, string>, payload binary, payload_bytes long"
    # Spark would merge so short a list into one task if it had no width.
    return archives.repartition(4 * default_parallelism(archives), "path").mapInArrow(read, columns)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, url, html, revisits)``: of pages with equal payloads the one with the largest id is
    stored, and ``revisits`` of the others is that id."""
    payload = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    known = pages.select("page_id", payload.alias("digest")).distinct()
    stored = known.groupBy("digest").agg(F.max("page_id").alias("stored"))
    revisits = F.when(F.col("page_id") < F.col("stored"), F.col("stored"))
    choice = join_hot_keys(known, stored, "digest").select(F.col("page_id").alias("id"), "digest", revisits.alias("revisits"))
    choice = choice.where("revisits is not null")
    rows = pages.select("page_id", "url", "html", payload.alias("own"))
    joined = rows.join(choice, (rows["page_id"] == choice["id"]) & (rows["own"] == choice["digest"]), "left")
    return joined.select("page_id", "url", "html", "revisits")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, read them back and describe each page's record."""
    pages = with_revisits(read_table(spark, root, "pages"))
    records = read_archives(write_archives(pages, scratch_path(spark, "archives"))).where("problem is null")

    def page(header: str):
        return F.regexp_extract(F.col("headers")[header], r"<urn:page:(-?\d+)>", 1).try_cast("bigint")

    return records.select(
        page("warc-record-id").alias("page_id"),
        "payload_bytes",
        F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
