"""What a stopped live job has stored, read from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.operators.joins import null_safe_join
from floodwatch.schema import FLOW_KEY

STORED = ["stored_packets", "stored_bytes", "stored_duration"]
# The state's own names repeat, so its fields are named by their order.
_STATE = (
    "struct<latest: struct<packets: bigint, bytes: bigint, duration: double, rate: double>, "
    "latest_order: struct<stime: timestamp, seq: bigint, arrival_time: timestamp, line_id: bigint>, "
    "stored_packets: bigint, stored_bytes: bigint, stored_duration: double>"
)


def read_flow_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Flow key and stored totals of a stopped :func:`floodwatch.streaming.live.start_flow_state` job."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", F.col("value").cast(_STATE).alias("v")).select(*FLOW_KEY, *[f"v.{c}" for c in STORED])


def stopped_flow_state(stored: DataFrame, processed: DataFrame, waiting: DataFrame) -> DataFrame:
    """Stored totals and waiting traffic per flow, after checking the former.

    ``processed`` and ``waiting`` are the parsed records before and after the stop. The plan fails
    when the state of a flow differs from the sums of its processed records, since a job
    resumed from it would go on with wrong totals. Durations are compared to a billionth,
    because their sum depends on its order.
    """
    sums = processed.groupBy(*FLOW_KEY).agg(
        F.sum("packets").alias("_packets"), F.sum("bytes").alias("_bytes"), F.sum("duration").alias("_duration"), F.lit(True).alias("_seen")
    )
    later = waiting.groupBy(*FLOW_KEY).agg(F.count(F.lit(1)).alias("waiting_records"), F.sum("packets").alias("waiting_packets"))
    flows = stored.select(*FLOW_KEY).union(sums.select(*FLOW_KEY)).union(later.select(*FLOW_KEY)).distinct()
    joined = null_safe_join(null_safe_join(null_safe_join(flows, stored, FLOW_KEY, "left"), sums, FLOW_KEY, "left"), later, FLOW_KEY, "left")
    apart = F.abs(F.col("stored_duration") - F.col("_duration")) > 1e-9 * F.greatest(F.lit(1.0), F.abs("_duration"))
    same = (
        F.col("stored_packets").eqNullSafe(F.col("_packets")) & F.col("stored_bytes").eqNullSafe(F.col("_bytes"))
        & ~F.coalesce(apart, F.lit(False))
    )
    flow = F.concat_ws(" ", *[F.col(c).cast("string") for c in FLOW_KEY])
    checked = F.when(same, F.col("stored_packets")).otherwise(
        F.raise_error(F.concat(F.lit("stored totals differ from the feed for flow "), flow)).cast("bigint")
    )
    return joined.select(
        *FLOW_KEY, checked.alias("stored_packets"), *STORED[1:],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("waiting_records", "waiting_packets")],
    )
