"""Attacks as incidents, and how fast live detection would have flagged them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.functions.scoring import DEFAULT_PROFILE, AttackProfile
from floodwatch.operators.detect import flag_ddos
from floodwatch.operators.traffic import episodes_of_slots, filter_class
from floodwatch.schema import FLOW_KEY
from floodwatch.session import materialize
from floodwatch.streaming.live import LATEST, TOTALS, score_flows


def attack_incidents(records: DataFrame, scored: DataFrame, catalogue: DataFrame, gap: int = 60) -> DataFrame:
    """One row per attack episode: times, volume, service, main source and share detected.

    ``scored`` are the records that can be scored, with their ``score``; ``catalogue`` has one
    description per port and protocol. Traffic is added up per slot of ``gap`` seconds, source
    and service before anything is put in order, so a flood costs a few rows a slot.
    """
    slot = F.floor(F.unix_micros("start_time") / F.lit(gap * 1_000_000)).alias("_slot")
    parts = materialize(
        filter_class(records, True).groupBy("dst_addr", slot, "src_addr", "dst_port", "protocol").agg(
            F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
            F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"),
        ),
        "incident_slots",
    )
    episodes = materialize(episodes_of_slots(parts, gap), "incident_episodes")
    flagged = flag_ddos(filter_class(scored, True)).filter("predicted").groupBy("dst_addr", slot).agg(F.count(F.lit(1)).alias("detected"))
    of_episode = ["dst_addr", "episode"]
    detected = flagged.join(episodes, ["dst_addr", "_slot"]).groupBy(*of_episode).agg(F.sum("detected").alias("detected"))
    placed = parts.join(episodes, ["dst_addr", "_slot"])
    totals = placed.groupBy(*of_episode).agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"),
        F.sum("records").cast("bigint").alias("records"), F.sum("bytes").alias("bytes"),
    )
    service = placed.groupBy(*of_episode, "dst_port", "protocol").agg(F.sum("records").alias("n")).groupBy(*of_episode).agg(
        F.max_by(F.struct("dst_port", "protocol"), F.struct("n", -F.col("dst_port"), F.col("protocol") == "tcp")).alias("service")
    )
    # ``min`` of the negated sum finds the largest and, among equals, the least address.
    source = placed.filter("src_addr is not null").groupBy(*of_episode, "src_addr").agg(F.sum("bytes").alias("sent")).groupBy(*of_episode).agg(
        F.min(F.struct((-F.col("sent")).alias("less"), "src_addr")).alias("top")
    )
    described = catalogue.select(F.col("port").alias("_port"), F.col("protocol").alias("_protocol"), "description")
    joined = totals.join(service, of_episode).join(source, of_episode, "left").join(detected, of_episode, "left")
    joined = joined.join(described, (F.col("service.dst_port") == F.col("_port")) & (F.col("service.protocol") == F.col("_protocol")), "left")
    return joined.select(
        "dst_addr", F.col("episode").cast("bigint").alias("episode"), "first_start", "last_start", "records", (F.col("bytes") / 1024.0).alias("kb"),
        F.concat(F.col("service.dst_port").cast("string"), F.lit(" - "), F.col("service.protocol")).alias("service"), "description",
        F.col("top.src_addr").alias("top_source"),
        F.when(F.col("bytes") != 0, -100.0 * F.col("top.less") / F.col("bytes")).alias("top_source_pct"),
        (100.0 * F.coalesce("detected", F.lit(0)) / F.col("records")).alias("detected_pct"),
    )


def detection_delay(records: DataFrame, profile: AttackProfile = DEFAULT_PROFILE, slot_seconds: int = 60) -> DataFrame:
    """Per attacked flow: its first attack record, when the live score first flags it, and what was missed.

    Every record is scored as live detection would right after it: with the record's own values
    and the flow's totals so far. Totals are added up per flow and slot of time first; the
    slots of a flow are put in order, and the records only within their slot, so a flow with a
    large share of all records is spread over its slots.
    """
    slot = F.floor(F.unix_micros("start_time") / F.lit(slot_seconds * 1_000_000)).alias("slot")
    rows = records.select(F.struct(*FLOW_KEY).alias("flow"), slot, "start_time", "record_id", "is_ddos", *LATEST)
    attacks = F.count_if("is_ddos")
    sums = {"packets": F.sum("packets"), "bytes": F.sum("bytes"), "duration": F.sum("duration"), "attacks": attacks}
    first = F.min(F.when(F.col("is_ddos"), F.struct("start_time", "record_id")))
    slots = rows.groupBy("flow", "slot").agg(*[v.alias(c) for c, v in sums.items()], first.alias("first"))
    of_flow = Window.partitionBy("flow")
    earlier = of_flow.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select(
        "flow", "slot", F.min("first").over(of_flow).alias("first"), F.sum("attacks").over(of_flow).alias("all_attacks"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in sums],
    ).filter("first is not null")
    in_slot = Window.partitionBy("flow", "slot").orderBy("start_time", "record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    replayed = rows.join(before, ["flow", "slot"]).select(
        "*", F.row_number().over(Window.partitionBy("flow", "slot").orderBy("start_time", "record_id")).alias("place"),
        *[(F.col(f"before_{c.removeprefix('total_')}") + F.sum(c.removeprefix("total_")).over(in_slot)).alias(c) for c in TOTALS],
        (F.col("before_attacks") + F.count_if("is_ddos").over(in_slot) - F.col("is_ddos").cast("int")).alias("missed"),
    )
    scores = score_flows(replayed.select("*", F.col("flow.dst_addr").alias("dst_addr"), F.col("flow.dst_port").alias("dst_port")), profile)
    counts = F.col("predicted") & (F.struct("start_time", "record_id") >= F.col("first"))
    flows = scores.groupBy("flow").agg(
        F.first("first").alias("first"), F.first("all_attacks").alias("all_attacks"),
        F.min(F.when(counts, F.struct("slot", "place", "start_time", "missed"))).alias("hit"),
    )
    delay = (F.unix_micros("hit.start_time") - F.unix_micros("first.start_time")) / 1e6
    return flows.select(
        "flow.*", F.col("first.start_time").alias("first_attack"), F.col("hit.start_time").alias("detected_at"), delay.alias("delay"),
        F.coalesce("hit.missed", "all_attacks").cast("bigint").alias("missed"),
    )
