"""A flow summary table maintained by merging newly landed records into it.

The summary holds, per flow, the sums over its timed records (packets, bytes, duration),
whether any of them is an attack, and how many were merged. Every column is a sum or an
OR, so a merge only writes the partial sums of its own batch, whatever the table's age,
and readers add the parts up by flow key, late rows included.

A part counts once the commit log lists it. A batch already in the log is skipped, and a
part written by a run that stopped before committing is ignored until the next attempt
overwrites it. :func:`compact` replaces the parts so far by one. Merges and compactions
of one table run one at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.schema import FLOW_KEY
from floodwatch.session import path_exists
from floodwatch.sources.records import valid_records

SUMS = ["packets", "bytes", "duration", "records"]
PART_SCHEMA = (
    "src_addr string, src_port long, dst_addr string, dst_port long, protocol string, "
    "is_ddos boolean, packets long, bytes long, duration double, records long, part string"
)
# ``replaced`` is true where a compaction took the part's place.
COMMIT_SCHEMA = "part string, replaced boolean"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/_commits"
    if not path_exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def _live_parts(spark: SparkSession, root: str) -> DataFrame:
    return _commits(spark, root).groupBy("part").agg(F.bool_or("replaced").alias("_r")).filter(~F.col("_r")).select("part")


def batch_flows(batch: DataFrame) -> DataFrame:
    """Per-flow partial sums of a batch's valid, timed records."""
    timed = valid_records(batch).filter(F.col("duration") > 0)
    return timed.groupBy(*FLOW_KEY).agg(
        F.bool_or("is_ddos").alias("is_ddos"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        F.sum("duration").alias("duration"),
        F.count(F.lit(1)).alias("records"),
    )


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """The partial sums of all parts that count."""
    if not path_exists(spark, f"{root}/parts"):
        return spark.createDataFrame([], PART_SCHEMA)
    return spark.read.schema(PART_SCHEMA).parquet(f"{root}/parts").join(_live_parts(spark, root), "part", "left_semi")


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*FLOW_KEY).agg(F.bool_or("is_ddos").alias("is_ddos"), *[F.sum(c).alias(c) for c in SUMS])


def _write_part(sums: DataFrame, part: str, root: str) -> None:
    (
        sums.withColumn("part", F.lit(part))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(f"{root}/parts")
    )


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: str, root: str, commit: bool = True) -> bool:
    """Merge one batch of landed records into the summary; False if already merged."""
    if not _commits(spark, root).filter(F.col("part") == F.lit(batch_id)).isEmpty():
        return False
    _write_part(batch_flows(batch), batch_id, root)
    if commit:
        spark.createDataFrame([(batch_id, False)], COMMIT_SCHEMA).write.mode("append").parquet(f"{root}/_commits")
    return True


def compact(spark: SparkSession, root: str) -> None:
    """Add up all parts into one, so that reads stay fast; the summary does not change.

    The log switches over in one write of one file. The replaced parts stay on disk for
    readers that started earlier.
    """
    part = f"compacted-{uuid.uuid4().hex}"
    old = _live_parts(spark, root).select("part", F.lit(True).alias("replaced"))
    _write_part(_totals(_stored(spark, root)), part, root)
    switch = old.unionByName(spark.createDataFrame([(part, False)], COMMIT_SCHEMA))
    switch.coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The committed flow summary with its flow rates."""
    stored = _totals(_stored(spark, root))
    return stored.select(
        *FLOW_KEY,
        "is_ddos",
        F.col("packets").cast("bigint").alias("packets"),
        F.col("bytes").cast("bigint").alias("bytes"),
        "duration",
        (F.col("packets") / F.col("duration")).alias("flow_rate"),
        (F.col("bytes") / F.col("duration")).alias("flow_byte_rate"),
        F.col("records").cast("bigint").alias("records"),
    )
