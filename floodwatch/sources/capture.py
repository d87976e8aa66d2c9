"""Labelled capture files: scan, parse into typed records, and quality reporting.

A capture line holds 37 fields in double quotes, separated by ``;``. Parsing deletes
every quote, drops trailing empty fields and splits; a line is kept when at least 35
fields remain, the protocol is exactly ``tcp`` or ``udp``, ports, packets and bytes are
sign-and-digit integers that fit 64 bits, and the two times, the duration and the rate
are finite decimals. Everything is a built-in expression over a ``value`` column, so
the same functions serve text files, tables of lines and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.functions.parsing import (
    epoch_seconds_to_timestamp,
    field,
    finite_double,
    keep_rows,
    split_fields,
    strict_long,
)
from floodwatch.schema import (
    ATTACK,
    BYTES,
    DADDR,
    DPORT,
    DUR,
    LABELLED_MIN_FIELDS,
    LTIME,
    PKTS,
    PROTO,
    RATE,
    RECORD_COLUMNS,
    SADDR,
    SPORT,
    STIME,
    TRANSPORT_PROTOCOLS,
)

INTEGER_FIELDS = {"src_port": SPORT, "dst_port": DPORT, "packets": PKTS, "bytes": BYTES}
DECIMAL_FIELDS = {"_stime": STIME, "_ltime": LTIME, "duration": DUR, "rate": RATE}

# Reasons a line is dropped, in the order they are checked.
DROP_REASONS = ("short", "bad_protocol", "bad_integer", "bad_decimal")


def scan_capture(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read capture text files as one dataset: ``(line_id, file_name, value)``, one row per line.

    Works for local, HDFS or object-store paths; repeated lines are kept. ``line_id`` tells
    the lines of one read apart; write the records before reading them more than once.
    """
    return spark.read.text(paths).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_name").alias("file_name"), "value"
    )


def _typed_fields(lines: DataFrame, min_fields: int) -> DataFrame:
    # Stage 1 splits each line once; stage 2 types each field from the split array;
    # stage 3 derives timestamps and the verdict from the typed fields. Each stage
    # references the previous one's columns, so no field is parsed twice.
    split = lines.withColumn("_f", split_fields(F.col("value"), ";"))
    f = F.col("_f")
    typed = {"_n": F.size(f), "protocol": field(f, PROTO)}
    for name, pos in INTEGER_FIELDS.items():
        typed[name] = strict_long(field(f, pos))
    for name, pos in DECIMAL_FIELDS.items():
        typed[name] = finite_double(field(f, pos))
    typed["src_addr"] = field(f, SADDR)
    typed["dst_addr"] = field(f, DADDR)
    typed["is_ddos"] = F.coalesce(field(f, ATTACK) == F.lit("1"), F.lit(False))
    staged = split.withColumns(typed).drop("_f")
    staged = staged.withColumns(
        {
            "start_time": epoch_seconds_to_timestamp(F.col("_stime")),
            "end_time": epoch_seconds_to_timestamp(F.col("_ltime")),
        }
    )
    ints_ok = F.lit(True)
    for name in INTEGER_FIELDS:
        ints_ok = ints_ok & F.col(name).isNotNull()
    # A finite time beyond the timestamp range keeps its line and is left null.
    decs_ok = F.col("_stime").isNotNull() & F.col("_ltime").isNotNull()
    decs_ok = decs_ok & F.col("duration").isNotNull() & F.col("rate").isNotNull()
    reason = (
        F.when(F.col("_n") < min_fields, F.lit("short"))
        .when(~F.coalesce(F.col("protocol").isin(list(TRANSPORT_PROTOCOLS)), F.lit(False)), F.lit("bad_protocol"))
        .when(~ints_ok, F.lit("bad_integer"))
        .when(~decs_ok, F.lit("bad_decimal"))
    )
    return staged.withColumn("_reason", reason)


def judge_capture_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``_reason``: the first check it fails, or null when it parses."""
    return _typed_fields(lines, LABELLED_MIN_FIELDS)


def parse_capture_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed labelled records from capture lines; lines that do not parse are dropped.

    ``keep`` lists input columns carried through in front (default ``["line_id"]``).
    ``is_ddos`` is true only when field 34 is exactly ``1``.
    """
    keep = ["line_id"] if keep is None else keep
    judged = judge_capture_lines(lines)
    out = [*keep, *[c for c in RECORD_COLUMNS if c != "line_id"]]
    return judged.select(keep_rows(F.col("_reason").isNull(), [F.col(c) for c in out]))


def capture_quality_report(lines: DataFrame) -> DataFrame:
    """Per capture file: lines, kept lines, drops by first failing check, repeated lines.

    A repeated line has the same text as a line with a smaller line number in the same
    file, so each distinct (file, text) contributes its count minus one. Each line is
    judged where it is read; the shuffle carries a SHA-256 digest of its text and the
    verdict, never the text, and the per-file counts follow from the per-text counts.
    """
    judged = judge_capture_lines(lines).select("file_name", F.unhex(F.sha2("value", 256)).alias("_text"), "_reason")
    per_text = judged.groupBy("file_name", "_text", "_reason").agg(F.count(F.lit(1)).alias("_c"))
    out = per_text.groupBy("file_name").agg(
        F.sum("_c").alias("lines"),
        F.sum(F.when(F.col("_reason").isNull(), F.col("_c"))).alias("kept"),
        *[F.sum(F.when(F.col("_reason") == F.lit(r), F.col("_c"))).alias(r) for r in DROP_REASONS],
        F.sum(F.col("_c") - 1).alias("repeated"),
    )
    cols = ("lines", "kept", *DROP_REASONS, "repeated")
    return out.select(
        "file_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def write_records(records: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write typed records as a new Parquet table at ``path``, which must not exist yet."""
    writer = records.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
