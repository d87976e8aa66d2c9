"""Flows: roll-ups of records by directional key, flow-rate profiles and rate attachment.

A flow is the key (src_addr, src_port, dst_addr, dst_port, protocol); a null source
address groups with null and apart from the empty text. Flow rates are ratios of sums
over the flow's timed records (duration > 0), not means of per-record rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.functions.ratios import ratio_or_zero
from floodwatch.operators import stats
from floodwatch.operators.joins import null_safe_join, skew_safe_lookup_join
from floodwatch.schema import FLOW_FEATURES, FLOW_KEY
from floodwatch.session import materialize

# Only the source address of a flow key may be null; it must match null.
NULLABLE_KEY = ["src_addr"]

# Identifier columns of landed records and of parsed capture lines.
RECORD_IDS = ("record_id", "line_id")


def _timed():
    return F.col("duration") > 0


def flow_rollup(records: DataFrame) -> DataFrame:
    """One row per flow with a timed record: label, totals and flow rates.

    ``is_ddos`` is true when any timed record of the flow is an attack. Grouping uses
    partial aggregation, so a flow with a huge share of records costs one row per map
    task in the shuffle, not one per record.
    """
    return (
        records.filter(_timed())
        .groupBy(*FLOW_KEY)
        .agg(
            F.bool_or("is_ddos").alias("is_ddos"),
            F.sum("packets").alias("packets"),
            F.sum("bytes").alias("bytes"),
            F.sum("duration").alias("duration"),
        )
        .withColumn("flow_rate", F.col("packets") / F.col("duration"))
        .withColumn("flow_byte_rate", F.col("bytes") / F.col("duration"))
    )


def flow_table(records: DataFrame) -> DataFrame:
    """Per flow over all records: record counts by class and timed totals.

    One aggregation serves several analyses: flows with timed records and their rates,
    mixed-label flows, records that cannot be scored, and the per-flow record counts
    that drive skew handling when records are joined back to their flows.
    """
    return (
        records.groupBy(*FLOW_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("is_ddos")).alias("n_ddos"),
            F.count_if(~F.col("is_ddos")).alias("n_legit"),
            F.count_if(_timed()).alias("n_timed"),
            F.count_if(_timed() & F.col("is_ddos")).alias("n_ddos_timed"),
            F.sum(F.when(F.col("is_ddos"), F.col("bytes"))).alias("ddos_bytes"),
            F.sum(F.when(_timed(), F.col("packets"))).alias("packets"),
            F.sum(F.when(_timed(), F.col("bytes"))).alias("bytes"),
            F.sum(F.when(_timed(), F.col("duration"))).alias("duration"),
        )
        .withColumn("flow_rate", ratio_or_zero(F.col("packets"), F.col("duration")))
        .withColumn("flow_byte_rate", ratio_or_zero(F.col("bytes"), F.col("duration")))
    )


def flow_rate_profile(flows: DataFrame) -> DataFrame:
    """Mean and population deviation of both flow rates per class; each flow weighs 1."""
    long = flows.select(
        "is_ddos",
        F.inline(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FLOW_FEATURES])
        ),
    )
    return long.groupBy("is_ddos", "feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
    )


def mixed_label_flows(records: DataFrame) -> DataFrame:
    """Flows with at least one attack and one legitimate record, with both counts."""
    return (
        records.groupBy(*FLOW_KEY)
        .agg(
            F.count_if(F.col("is_ddos")).cast("bigint").alias("n_ddos"),
            F.count_if(~F.col("is_ddos")).cast("bigint").alias("n_legit"),
        )
        .filter((F.col("n_ddos") > 0) & (F.col("n_legit") > 0))
    )


def unscored_records(records: DataFrame) -> DataFrame:
    """Per class, records whose flow has no timed record; both classes always present.

    Computed from per-flow counts alone, without joining records back to flows.
    """
    table = flow_table(records).filter(F.col("n_timed") == 0)
    totals = table.agg(
        F.coalesce(F.sum("n_ddos"), F.lit(0)).alias("t"), F.coalesce(F.sum("n_legit"), F.lit(0)).alias("f")
    )
    rows = F.array(
        F.struct(F.lit(True).alias("is_ddos"), F.col("t").alias("n")),
        F.struct(F.lit(False).alias("is_ddos"), F.col("f").alias("n")),
    )
    return totals.select(F.inline(rows)).select("is_ddos", F.col("n").cast("bigint"))


def attach_flow_rates(
    records: DataFrame, hot_share: float = 0.02, table: DataFrame | None = None
) -> DataFrame:
    """Every record whose flow has a timed record, plus its own and its flow's rates.

    Adds ``byte_rate`` (bytes / duration, 0 for an untimed record), ``flow_rate`` and
    ``flow_byte_rate``. The per-flow table is materialised once in the checkpoint
    folder, unless the caller passes it as ``table``; records are joined back to it by
    flow key with hot flows salted, so a flow holding a third of all records is spread
    over many tasks. The salt comes from the record's identifier where it has one, so
    the join reads no column that the caller does not ask for.
    """
    table = materialize(flow_table(records), "flow_table") if table is None else table
    flows = table.select(
        *FLOW_KEY, "flow_rate", "flow_byte_rate", "n_records", (F.col("n_timed") > 0).alias("_usable")
    )
    joined = skew_safe_lookup_join(
        records,
        flows,
        FLOW_KEY,
        "n_records",
        hot_share=hot_share,
        salt_by=[c for c in RECORD_IDS if c in records.columns] or None,
        nullable=NULLABLE_KEY,
        usable="_usable",
    )
    return joined.select(
        *records.columns,
        ratio_or_zero(F.col("bytes"), F.col("duration")).alias("byte_rate"),
        "flow_rate",
        "flow_byte_rate",
    )


def flow_duration_profile(records: DataFrame) -> DataFrame:
    """Per class, how long flows last and how many timed records they have.

    Each flow weighs 1. Features ``duration`` and ``records`` get a five-number summary
    and the mean and population deviation, untrimmed.
    """
    table = flow_table(records).filter(F.col("n_timed") > 0)
    series = table.select(
        (F.col("n_ddos_timed") > 0).alias("is_ddos"),
        F.inline(
            F.array(
                F.struct(F.lit("duration").alias("feature"), F.col("duration").alias("value")),
                F.struct(F.lit("records").alias("feature"), F.col("n_timed").cast("double").alias("value")),
            )
        ),
    )
    series = materialize(series, "flow_durations")
    fits = stats.fit_gaussian(series).drop("n")
    return null_safe_join(stats.five_number_summary(series), fits, stats.SERIES)
