"""A streaming source for text files that grow while they are read.

Spark's own file source takes a file once, as it is when first seen. Sensors append to a file
for an hour, so this source remembers how many bytes of each file have been read. A batch is
a range of bytes per file, kept in the query's checkpoint: it can be read again after a
failure, and a restarted query goes on where it stopped.

A line ends with a line feed, a carriage return or both. Bytes after the last line end wait until
the line is complete.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from floodwatch.session import open_store

_LINE_END = re.compile(rb"\r\n|\r|\n")
_CHUNK = 1 << 16
#: Files are named for the hour in which their lines arrive, in UTC.
HOUR_IN_NAME = r"(\d{4}-\d{2}-\d{2})T(\d{2})"


@dataclass
class Piece(InputPartition):
    """The lines of a file that begin from byte ``start`` up to ``stop``."""

    name: str
    start: int
    stop: int


def complete_until(file, known: int, size: int) -> int:
    """Place after the last line end in the bytes from ``known`` to ``size``."""
    while size > known:
        start = max(known, size - _CHUNK)
        data = file.read_at(size - start, start)
        last = max(data.rfind(b"\n"), data.rfind(b"\r"))
        if last >= 0:
            return start + last + 1
        size = start
    return known


def lines_between(file, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
    """Place and bytes of the lines that begin from ``start`` up to ``stop``.

    The byte before ``start`` tells whether a line begins there; the last line is read to its end.
    """
    begin = max(0, start - 1)
    data = bytearray(file.read_at(stop - begin, begin))
    while data and data[-1] not in b"\r\n":
        more = file.read_at(_CHUNK, begin + len(data))
        end = _LINE_END.search(more)
        data += more[: end.end()] if end else more
        if not more:
            break
    at = 0
    if start:
        first = _LINE_END.search(data)
        at = first.end() if first else len(data)
    for end in _LINE_END.finditer(data, at):
        if begin + at >= stop:
            return
        yield begin + at, bytes(data[at : end.start()])
        at = end.end()


class GrowingTextReader(DataSourceStreamReader):
    """Offsets are the bytes read of each file in the folder."""

    def __init__(self, options: dict) -> None:
        self.folder, self.piece = options["path"], int(options.get("pieceBytes", 1 << 24))
        self.known: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, path = open_store(self.folder)
        for info in store.get_file_info(fs.FileSelector(path, allow_not_found=True)):
            name, known = info.base_name, self.known.get(info.base_name, 0)
            if info.type == fs.FileType.File and info.size > known and name[0] not in "._":
                with store.open_input_file(info.path) as file:
                    self.known[name] = complete_until(file, known, info.size)
        return dict(self.known)

    def partitions(self, start: dict, end: dict) -> list[Piece]:
        return [
            Piece(name, at, min(at + self.piece, stop))
            for name, stop in sorted(end.items())
            for at in range(start.get(name, 0), stop, self.piece)
        ]

    def read(self, partition: Piece) -> Iterator[pa.RecordBatch]:
        store, path = open_store(self.folder)
        with store.open_input_file(f"{path}/{partition.name}") as file:
            rows: list[tuple[int, str]] = []
            for place, line in lines_between(file, partition.start, partition.stop):
                rows.append((place, line.decode("utf-8", "replace")))
                if len(rows) == 10_000:
                    yield self._batch(partition.name, rows)
                    rows = []
            yield self._batch(partition.name, rows)

    @staticmethod
    def _batch(name: str, rows: list[tuple[int, str]]) -> pa.RecordBatch:
        places, lines = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(rows), pa.string()), pa.array(places, pa.int64()), pa.array(lines, pa.string())], ["file", "place", "value"]
        )


class GrowingText(DataSource):
    """Rows (file, place, value): the lines of all files in a folder, as they are appended."""

    @classmethod
    def name(cls) -> str:
        return "growing_text"

    def schema(self) -> str:
        return "file string, place bigint, value string"

    def streamReader(self, schema) -> GrowingTextReader:
        return GrowingTextReader(self.options)


def read_growing_text(spark: SparkSession, folder: str, piece_bytes: int = 1 << 24) -> DataFrame:
    """Stream of live lines ``(line_id, arrival_time, value)`` from the growing text files in ``folder``.

    A line's arrival time is the hour in its file's name and its id the place in the file, so
    lines are in order of arrival however they were appended. ``folder`` must be reachable from every executor;
    bytes once written must not change. A task reads about ``piece_bytes`` of a file.
    """
    spark.dataSource.register(GrowingText)
    lines = spark.readStream.format("growing_text").option("pieceBytes", piece_bytes).load(folder)
    hour = F.concat_ws(" ", F.regexp_extract("file", HOUR_IN_NAME, 1), F.concat(F.regexp_extract("file", HOUR_IN_NAME, 2), F.lit(":00:00Z")))
    return lines.select(F.col("place").alias("line_id"), hour.try_cast("timestamp").alias("arrival_time"), "value")
