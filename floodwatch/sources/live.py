"""Unlabelled live capture lines: parsing into live records and feed quality.

Live lines share the capture layout but carry no label, and times are not validated:
a line is kept when at least 31 fields remain after trailing empty fields are dropped,
the protocol is ``tcp`` or ``udp``, ports, packets and bytes are strict integers, and the
duration and rate are finite decimals. The start time and sequence number are kept as
nullable ordering fields, used to find a flow's latest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.functions.parsing import (
    DIGITS_PATTERN,
    epoch_seconds_to_timestamp,
    field,
    finite_double,
    keep_rows,
    split_fields,
    strict_long,
)
from floodwatch.schema import (
    BYTES,
    DADDR,
    DPORT,
    DUR,
    LIVE_MIN_FIELDS,
    LIVE_RECORD_COLUMNS,
    PKTS,
    PROTO,
    RATE,
    SADDR,
    SEQ,
    SPORT,
    STIME,
    TRANSPORT_PROTOCOLS,
)

INTEGER_FIELDS = {"src_port": SPORT, "dst_port": DPORT, "packets": PKTS, "bytes": BYTES}
DECIMAL_FIELDS = {"duration": DUR, "rate": RATE}
DROP_REASONS = ("short", "bad_protocol", "bad_integer", "bad_decimal")


def judge_live_lines(lines: DataFrame) -> DataFrame:
    """Every live line with its typed fields and ``_reason`` (null when it parses)."""
    split = lines.withColumn("_f", split_fields(F.col("value"), ";"))
    f = F.col("_f")
    typed = {"_n": F.size(f), "protocol": field(f, PROTO)}
    for name, pos in INTEGER_FIELDS.items():
        typed[name] = strict_long(field(f, pos))
    for name, pos in DECIMAL_FIELDS.items():
        typed[name] = finite_double(field(f, pos))
    typed["_stime"] = finite_double(field(f, STIME))
    typed["seq"] = strict_long(field(f, SEQ), DIGITS_PATTERN)
    typed["src_addr"] = field(f, SADDR)
    typed["dst_addr"] = field(f, DADDR)
    staged = split.withColumns(typed).drop("_f")
    staged = staged.withColumn("stime", epoch_seconds_to_timestamp(F.col("_stime")))
    ints_ok = F.lit(True)
    for name in INTEGER_FIELDS:
        ints_ok = ints_ok & F.col(name).isNotNull()
    decs_ok = F.col("duration").isNotNull() & F.col("rate").isNotNull()
    reason = (
        F.when(F.col("_n") < LIVE_MIN_FIELDS, F.lit("short"))
        .when(~F.coalesce(F.col("protocol").isin(list(TRANSPORT_PROTOCOLS)), F.lit(False)), F.lit("bad_protocol"))
        .when(~ints_ok, F.lit("bad_integer"))
        .when(~decs_ok, F.lit("bad_decimal"))
    )
    return staged.withColumn("_reason", reason)


def parse_live_lines(lines: DataFrame) -> DataFrame:
    """Typed live records; lines that do not parse are dropped, resent lines kept.

    Works unchanged on a batch table of lines or on a streaming frame of lines.
    """
    judged = judge_live_lines(lines)
    return judged.select(keep_rows(F.col("_reason").isNull(), [F.col(c) for c in LIVE_RECORD_COLUMNS]))


def live_line_quality_report(lines: DataFrame) -> DataFrame:
    """One row: lines, kept, drops by first failing check, untimed kept lines, resent lines.

    A resent line repeats the text of a line earlier in arrival order, so each distinct
    text contributes its count minus one. Each line is judged where it is read; the
    shuffle carries a SHA-256 digest of its text and the verdict, never the text. The
    verdict is a function of the text alone, so every count follows from the per-text
    counts.
    """
    verdicts = judge_live_lines(lines).select(
        F.unhex(F.sha2("value", 256)).alias("_text"), "_reason", F.col("stime").isNull().alias("_untimed")
    )
    judged = verdicts.groupBy("_text", "_reason", "_untimed").agg(F.count(F.lit(1)).alias("_c"))
    kept = F.col("_reason").isNull()
    out = judged.agg(
        F.sum("_c").alias("lines"),
        F.sum(F.when(kept, F.col("_c"))).alias("kept"),
        *[F.sum(F.when(F.col("_reason") == F.lit(r), F.col("_c"))).alias(r) for r in DROP_REASONS],
        F.sum(F.when(kept & F.col("_untimed"), F.col("_c"))).alias("untimed"),
        F.sum(F.col("_c") - 1).alias("resent"),
    )
    cols = ("lines", "kept", *DROP_REASONS, "untimed", "resent")
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
