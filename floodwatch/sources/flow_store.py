"""Records and flows stored in buckets by flow, for analyses that are run again and again.

Joining records to their flows shuffles every record. Stored this way, records are shuffled
once, when they are written; later joins read matching buckets side by side. A flow with a
large share of all records is stored in several parts, so that no bucket and no task
holds it whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.functions.ratios import ratio_or_zero
from floodwatch.operators.flows import RECORD_IDS, flow_table
from floodwatch.schema import FLOW_KEY
from floodwatch.session import fresh_dir, materialize, shuffle_partitions

_PLACE = ["flow_id", "part"]


def flow_id() -> Column:
    """One never-null column that stands for the flow key; a null address differs from an empty one."""
    return F.md5(F.to_json(F.struct(*FLOW_KEY)))


def store_by_flow(records: DataFrame, name: str, buckets: int | None = None, hot_share: float = 0.02) -> None:
    """Save ``records`` and their flows as the tables ``<name>_records`` and ``<name>_flows``.

    Both have the same ``buckets`` (default: the session's shuffle partitions) and lie in a new
    folder beside the checkpoints. Flows with at least ``hot_share`` of all records, at most
    ``1 / hot_share`` of them, are spread over parts by a hash of the record's identifier.
    """
    spark = records.sparkSession
    buckets = buckets or shuffle_partitions(spark)
    flows = materialize(flow_table(records).withColumn("flow_id", flow_id()), "flow_table")
    total = flows.agg(F.sum("n_records")).first()[0] or 0
    parts = F.when(F.col("n_records") >= hot_share * total, F.greatest(F.lit(2), F.ceil(F.col("n_records") * buckets / max(1, total)))).otherwise(1)
    flows = flows.withColumn("parts", parts.cast("bigint"))
    hot = flows.filter("parts > 1").select("flow_id", "parts")
    identifier = [c for c in RECORD_IDS if c in records.columns] or records.columns
    part = F.pmod(F.xxhash64(*identifier), F.coalesce("parts", F.lit(1)))
    placed = records.withColumn("flow_id", flow_id()).join(F.broadcast(hot), "flow_id", "left").withColumn("part", part).drop("parts")
    spread = flows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
    folder = fresh_dir(spark, "flow_store")
    for table, rows in (("records", placed), ("flows", spread)):
        # One task writes one bucket, as one file.
        writer = rows.repartition(buckets, *_PLACE).write.bucketBy(buckets, *_PLACE)
        writer.option("path", f"{folder}/{table}").saveAsTable(f"{name}_{table}")


def stored_flow_rates(spark: SparkSession, name: str) -> DataFrame:
    """What :func:`floodwatch.operators.flows.attach_flow_rates` returns, without shuffling records."""
    records = spark.table(f"{name}_records")
    flows = spark.table(f"{name}_flows").filter("n_timed > 0").select(*_PLACE, "flow_rate", "flow_byte_rate")
    return records.join(flows, _PLACE).select(
        *[c for c in records.columns if c not in _PLACE],
        ratio_or_zero(F.col("bytes"), F.col("duration")).alias("byte_rate"),
        "flow_rate",
        "flow_byte_rate",
    )
