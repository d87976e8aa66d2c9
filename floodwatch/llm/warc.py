"""WARC archives: a writer that stores equal payloads once and a reader that salvages.

Every record is a gzip member of its own. When a member or record fails its checks, the
reader looks for the next place where a member or a version line begins, goes on from
there and reports the bytes it had to skip, so one damaged record costs only itself.
"""

from __future__ import annotations

import base64
import contextlib
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.session import fresh_dir, materialize, open_store, shuffle_partitions

GZIP = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r?\n")
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
CHUNK = 1 << 20


class DamagedRecord(ValueError):
    """A member or record that fails a check."""


@dataclass
class Found:
    """A record, or a gap of skipped bytes (``reason`` set), at ``offset`` of an archive."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    reason: str | None = None


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": str(len(block))}.items()]
    whole = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(whole) + packer.flush()


def hex_digest(stated: str) -> str:
    """A digest as lower-case hex, without its algorithm; crawlers write SHA-1 in base32 or hex."""
    algorithm, _, value = stated.rpartition(":")
    if algorithm.lower() == "sha1" and len(value) == 32:
        with contextlib.suppress(ValueError):
            return base64.b32decode(value, casefold=True).hex()
    return value.lower()


def _digest_fits(stated: str, block: bytes) -> bool:
    """Whether a block has its stated digest; unknown algorithms are believed."""
    algorithm = stated.partition(":")[0].lower().replace("-", "")
    if algorithm not in ("sha1", "sha256", "md5"):
        return True
    return hex_digest(stated) == hashlib.new(algorithm, block).hexdigest()


def _parse(data: bytes, exact: bool) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and length of the record that ``data`` starts with."""
    version = _VERSION.match(data)
    if not version:
        raise DamagedRecord("no version line")
    end = data.find(b"\r\n\r\n", version.end() - 2)
    if end < 0:
        raise DamagedRecord("headers do not end")
    headers = {}
    for line in data[version.end() : end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if line and not colon:
            raise DamagedRecord("bad header line")
        headers[name.strip().lower()] = value.strip()
    size = headers.get("content-length", "")
    if not size.isascii() or not size.isdigit():
        raise DamagedRecord("no content length")
    start, stop = end + 4, end + 4 + int(size)
    if data[stop : stop + 4] != b"\r\n\r\n" or exact and len(data) != stop + 4:
        raise DamagedRecord("length and content differ")
    block = data[start:stop]
    if not _digest_fits(headers.get("warc-block-digest", ""), block):
        raise DamagedRecord("digest differs")
    return headers, block, stop + 4


class SalvageReader:
    """Read the records of one archive from a stream, skipping what is damaged.

    It holds the bytes of the record at hand; a plain record that claims to be longer than
    ``max_record`` counts as damaged.
    """

    def __init__(self, stream, max_record: int = 1 << 30) -> None:
        self.stream, self.max_record = stream, max_record
        self.buffer, self.at, self.dropped, self.ended = bytearray(), 0, 0, False

    @property
    def offset(self) -> int:
        """Place in the archive of the next byte to look at."""
        return self.dropped + self.at

    def _more(self) -> bool:
        if self.at > CHUNK:
            del self.buffer[: self.at]
            self.dropped += self.at
            self.at = 0
        data = b"" if self.ended else self.stream.read(CHUNK)
        self.ended = not data
        self.buffer += data
        return not self.ended

    def _left(self) -> int:
        return len(self.buffer) - self.at

    def _member(self) -> tuple[dict[str, str], bytes, int]:
        unpacker, parts, used = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if used == self._left() and not self._more():
                raise DamagedRecord("member is cut off")
            piece = bytes(self.buffer[self.at + used : self.at + used + (1 << 14)])
            try:
                parts.append(unpacker.decompress(piece))
            except zlib.error as error:
                raise DamagedRecord("member is damaged") from error
            used += len(piece)
        headers, block, _ = _parse(b"".join(parts), exact=True)
        return headers, block, used - len(unpacker.unused_data)

    def _plain(self) -> tuple[dict[str, str], bytes, int]:
        if not _VERSION.match(self.buffer, self.at):
            raise DamagedRecord("no version line")
        while (end := self.buffer.find(b"\r\n\r\n", self.at)) < 0 and self._left() < CHUNK and self._more():
            pass
        size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)\r", self.buffer[self.at : end + 1] if end >= 0 else b"")
        whole = end - self.at + 8 + (int(size[1]) if size else 0)
        if whole > self.max_record:
            raise DamagedRecord("record is too long")
        while self._left() < whole and self._more():
            pass
        return _parse(bytes(self.buffer[self.at : self.at + whole]), exact=False)

    def __iter__(self) -> Iterator[Found]:
        gap: Found | None = None
        while self._left() >= 16 or self._more() or self._left():
            if self._left() < 16 and not self.ended:
                continue
            try:
                gzipped = self.buffer.startswith(GZIP, self.at)
                headers, block, length = self._member() if gzipped else self._plain()
            except DamagedRecord as error:
                gap = gap or Found(self.offset, 0, reason=str(error))
                self._seek_start()
                continue
            if gap:
                gap.length = self.offset - gap.offset
                yield gap
                gap = None
            yield Found(self.offset, length, headers, block)
            self.at += length
        if gap:
            gap.length = self.offset - gap.offset
            yield gap

    def _seek_start(self) -> None:
        """Move on to the next place where a member or a version line may begin."""
        self.at += 1
        while not (match := _START.search(self.buffer, self.at)):
            self.at = max(self.at, len(self.buffer) - 15)
            if not self._more():
                self.at = len(self.buffer)
                return
        self.at = match.start()


def _http(size: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_from: int = 1000,
    archive_bytes: int = 1 << 26,
) -> DataFrame:
    """Write a record per row and return the table of archives: path, n_records, n_bytes.

    Of rows with equal payloads of at least ``revisit_from`` bytes, the one with the largest id
    is stored as a response and the others as revisits that refer to it; null ids count as
    smallest, and of rows that repeat an id one is the response. Shorter payloads are all
    responses. A null page has an empty payload. ``folder`` (default: a new one in the shared
    checkpoint folder) must be reachable from every executor; archives that a lost task left
    there are not in the table.
    """
    spark = pages.sparkSession
    folder = folder or fresh_dir(spark, "warc")
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("tag"), F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("rank"),
            F.col(url_col).cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"),
        ),
        "payloads",
    )
    stored = (
        rows.filter(F.col("size") >= revisit_from).groupBy("digest")
        .agg(F.max(F.struct("rank", "tag", "id")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        .select("digest", F.col("first.tag").alias("first_tag"), F.col("first.id").alias("first_id"))
    )
    records = rows.join(materialize(stored, "repeated-payloads"), "digest", "left").select(
        "tag", "id", "url", "digest", "size", "first_id", "first_tag",
        F.when(F.col("first_tag").isNull() | (F.col("first_tag") == F.col("tag")), F.col("html")).alias("payload"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        done, out, name, count, size = [], None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                block = _http(row["size"]) + (row["payload"] or "").encode()
                headers = {
                    "WARC-Type": "response" if row["payload"] is not None else "revisit",
                    "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
                    "WARC-Record-ID": f"<urn:page:{row['id'] or ''}:{row['tag']}>",
                    "WARC-Payload-Digest": f"sha1:{row['digest']}",
                    "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if row["url"] is not None:
                    headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", row["url"])
                if row["payload"] is None:
                    headers["WARC-Refers-To"] = f"<urn:page:{row['first_id'] or ''}:{row['first_tag']}>"
                    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                size += out.write(record_bytes(headers, block))
                count += 1
                if size >= archive_bytes:
                    out.close()
                    done.append((f"{folder}/{name}", count, size))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count, size))
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
            names=["path", "n_records", "n_bytes"],
        )

    return materialize(records.mapInArrow(write, "path string, n_records bigint, n_bytes bigint"), "archives")


def read_archives(archives: DataFrame, path_col: str = "path") -> DataFrame:
    """Records and gaps of the archives listed in a column of paths.

    Returns archive, offset, length, gap (why bytes were skipped; null for records), record_id,
    record_type, refers_to, target_uri, http_length (as the HTTP headers state it), payload
    (null for revisits and gaps) and payload_digest (as found, or as stated by a revisit).
    Any gzip-per-record or uncompressed WARC file will do; an empty one has no rows.
    """
    kinds = {
        "archive": pa.string(), "offset": pa.int64(), "length": pa.int64(), "gap": pa.string(), "record_id": pa.string(),
        "record_type": pa.string(), "refers_to": pa.string(), "target_uri": pa.string(), "http_length": pa.int64(),
        "payload": pa.binary(), "payload_digest": pa.string(),
    }

    def as_row(path: str, found: Found) -> dict:
        row = {"archive": path, "offset": found.offset, "length": found.length, "gap": found.reason}
        if found.reason is None:
            get = found.headers.get
            kind, payload = get("warc-type"), found.block
            if "application/http" in get("content-type", ""):
                http, _, payload = found.block.partition(b"\r\n\r\n")
                stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
                row["http_length"] = int(stated[1]) if stated else None
            revisit = kind == "revisit"
            row |= {
                "record_id": get("warc-record-id"), "record_type": kind, "refers_to": get("warc-refers-to"),
                "target_uri": get("warc-target-uri"), "payload": None if revisit else payload,
                "payload_digest": hex_digest(get("warc-payload-digest", "")) if revisit else hashlib.sha1(payload).hexdigest(),
            }
        return row

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(k) for r in rows], t) for k, t in kinds.items()], names=list(kinds))

        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = open_store(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for found in SalvageReader(stream):
                        rows.append(as_row(path, found))
                        held += len(found.block)
                        if held > 1 << 23:
                            yield batch_of(rows)
                            rows, held = [], 0
                yield batch_of(rows)

    schema = ", ".join(f"{k} {'bigint' if t == pa.int64() else 'binary' if t == pa.binary() else 'string'}" for k, t in kinds.items())
    # A stated number of partitions keeps adaptive execution from merging the short list of
    # paths, and with it the reading of all archives, into one task.
    spread = archives.select(F.col(path_col)).repartition(shuffle_partitions(archives.sparkSession), F.col(path_col))
    return spread.mapInArrow(read, schema)
