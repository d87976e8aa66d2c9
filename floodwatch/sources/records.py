"""Landed flow records: validation, rejected rows, and re-delivery measurement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodwatch.schema import FLOW_RECORD_COLUMNS, TRANSPORT_PROTOCOLS

# Columns that must be present on a record fit for analysis.
REQUIRED_COLUMNS = ("start_time", "end_time", "src_port", "dst_port", "bytes", "rate")


def _finite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))


def rejection_reason(records: DataFrame) -> Column:
    """The first rule a landed record fails, or null when it is valid.

    Rules, in order: protocol is exactly ``tcp`` or ``udp``; start_time, end_time,
    src_port, dst_port, bytes and rate are present; duration and rate are finite.
    ``src_addr`` is not checked: null and empty addresses are kept as they are.
    """
    reason = F.when(
        ~F.coalesce(F.col("protocol").isin(list(TRANSPORT_PROTOCOLS)), F.lit(False)),
        F.lit("protocol"),
    )
    for name in REQUIRED_COLUMNS:
        reason = reason.when(F.col(name).isNull(), F.lit(f"{name}_null"))
    reason = reason.when(~_finite(F.col("duration")), F.lit("duration_not_finite"))
    reason = reason.when(~_finite(F.col("rate")), F.lit("rate_not_finite"))
    return reason


def is_valid(records: DataFrame) -> Column:
    """True for records fit for analysis (see :func:`rejection_reason`), else false or null.

    Meant for filters, where null drops the row like false. It is kept a plain
    conjunction so the protocol and not-null parts are pushed down to the Parquet scan.
    """
    cond = F.col("protocol").isin(list(TRANSPORT_PROTOCOLS))
    for name in REQUIRED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond & _finite(F.col("duration")) & _finite(F.col("rate"))


def valid_records(records: DataFrame) -> DataFrame:
    """Every valid row, columns unchanged; repeated rows appear as often as they occur."""
    return records.filter(is_valid(records))


def rejected_records(records: DataFrame) -> DataFrame:
    """Every invalid row with the first rule it fails in ``reason``."""
    return records.withColumn("reason", rejection_reason(records)).filter(
        F.col("reason").isNotNull()
    )


def validate_flow_records(records: DataFrame, rejects_path: str) -> DataFrame:
    """Write rejected rows with their reason to the new folder ``rejects_path``; return the valid rows.

    The rejected rows are a small side output written as Parquet; the valid rows are
    returned lazily so callers can keep composing the plan.
    """
    rejected_records(records).write.parquet(rejects_path)
    return valid_records(records)


def row_digest(records: DataFrame) -> Column:
    """SHA-256 over every column of a landed record: equal exactly where the rows are equal.

    JSON leaves null fields out, which keeps null apart from the empty text. Times count
    in whole microseconds, and adding 0 turns a negative zero into a plain one.
    """
    plain = []
    for name in FLOW_RECORD_COLUMNS:
        kind, value = records.schema[name].dataType.typeName(), F.col(name)
        if kind == "timestamp":
            value = F.unix_micros(value)
        elif kind == "double":
            value = value + F.lit(0.0)
        plain.append(value.alias(name))
    return F.unhex(F.sha2(F.to_json(F.struct(*plain)), 256))


def duplicate_records_report(records: DataFrame) -> DataFrame:
    """Per capture file: rows, distinct rows, repeated rows and ids that occur twice.

    Rows compare on every column, null equal to null and NaN equal to NaN (Spark's
    grouping semantics). One aggregation collapses exact copies, with map-side
    combining; a second, over the distinct rows, counts ids. Rows travel as a digest
    beside their file and id, not in full.
    """
    hashed = records.select("capture_file", "record_id", row_digest(records).alias("_row"))
    distinct_rows = hashed.groupBy("capture_file", "record_id", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("capture_file", "record_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_id.groupBy("capture_file").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repeated"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("copied_ids"),
    )
