"""Traffic breakdowns of valid records: classes, protocols, destinations and time span.

Each breakdown is one aggregation with map-side combining. Class and protocol shares
are global aggregates of conditional counts, so they never shuffle records by class,
whose attack side holds nearly all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.functions.ratios import percent
from floodwatch.schema import TRANSPORT_PROTOCOLS
from floodwatch.session import materialize


def _timed():
    return F.col("duration") > 0


def _attack():
    return F.col("is_ddos")


def _legit():
    return ~F.col("is_ddos")


def filter_class(records: DataFrame, is_ddos: bool) -> DataFrame:
    """Records of one traffic class."""
    return records.filter(F.col("is_ddos") == F.lit(is_ddos))


def filter_timed(records: DataFrame) -> DataFrame:
    """Records with a positive duration, the base of every rate."""
    return records.filter(_timed())


def timed_records_by_class(records: DataFrame, is_ddos: bool = True) -> DataFrame:
    """Records of one class with a positive duration, columns unchanged."""
    return filter_timed(filter_class(records, is_ddos))


def record_counts(records: DataFrame) -> DataFrame:
    """One row: all records, per class, and per class among timed records."""
    return records.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_attack()).alias("n_ddos"),
        F.count_if(_legit()).alias("n_legit"),
        F.count_if(_attack() & _timed()).alias("n_ddos_timed"),
        F.count_if(_legit() & _timed()).alias("n_legit_timed"),
    ).select(*[F.col(c).cast("bigint").alias(c) for c in ("n", "n_ddos", "n_legit", "n_ddos_timed", "n_legit_timed")])


def class_share(records: DataFrame) -> DataFrame:
    """Two rows, ``DDoS`` and ``Legit``: count, timed count and share of all records."""
    counts = record_counts(records)
    rows = F.array(
        F.struct(F.lit("DDoS").alias("traffic_class"), F.col("n_ddos").alias("k"), F.col("n_ddos_timed").alias("t")),
        F.struct(F.lit("Legit").alias("traffic_class"), F.col("n_legit").alias("k"), F.col("n_legit_timed").alias("t")),
    )
    return counts.select("n", F.inline(rows)).select(
        "traffic_class",
        F.col("k").alias("n"),
        F.col("t").alias("n_timed"),
        percent(F.col("k"), F.col("n")).alias("pct"),
    )


def protocol_share(records: DataFrame) -> DataFrame:
    """Attack records per transport protocol and their share of all attack records.

    Both protocols always get a row; the share is null when there is no attack.
    """
    attacks = records.filter(_attack())
    counts = attacks.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("protocol") == F.lit(p)).alias(p) for p in TRANSPORT_PROTOCOLS],
    )
    rows = F.array(*[F.struct(F.lit(p).alias("protocol"), F.col(p).alias("n")) for p in TRANSPORT_PROTOCOLS])
    return counts.select("_all", F.inline(rows)).select(
        "protocol", F.col("n").cast("bigint").alias("n"), percent(F.col("n"), F.col("_all")).alias("pct")
    )


def destination_bytes(records: DataFrame) -> DataFrame:
    """Kilobytes received per destination address: all traffic and attack traffic only.

    ``ddos_kb`` is null for an address that received no attack record.
    """
    return records.groupBy("dst_addr").agg(
        (F.sum("bytes") / F.lit(1024.0)).alias("total_kb"),
        (F.sum(F.when(_attack(), F.col("bytes"))) / F.lit(1024.0)).alias("ddos_kb"),
    )


def top_targets(volumes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` addresses with the most attack kilobytes, ranked; ties by address.

    ``volumes`` is the output of :func:`destination_bytes`. The top-k is a
    ``TakeOrderedAndProject``: each partition keeps its own k best before one merge.
    """
    best = (
        volumes.filter(F.col("ddos_kb").isNotNull())
        .orderBy(F.col("ddos_kb").desc(), F.col("dst_addr").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("ddos_kb").desc(), F.col("dst_addr").asc()))
    return best.select(rank.cast("bigint").alias("rank"), "dst_addr", "ddos_kb")


def target_traffic(volumes: DataFrame, k: int = 5) -> DataFrame:
    """Total beside attack kilobytes for the ``k`` most attacked addresses only.

    The per-address volumes already carry both sums, so restricting them to the top-k
    attacked addresses is one ``TakeOrderedAndProject`` over a single aggregation.
    """
    return (
        volumes.filter(F.col("ddos_kb").isNotNull())
        .orderBy(F.col("ddos_kb").desc(), F.col("dst_addr").asc())
        .limit(k)
        .select("dst_addr", "total_kb", "ddos_kb")
    )


def attack_time_span(records: DataFrame) -> DataFrame:
    """One row: earliest and latest start time of any attack record (nulls if none)."""
    return records.filter(_attack()).agg(
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start")
    )


def attack_time_span_by_target(records: DataFrame) -> DataFrame:
    """Per attacked address: attack records and their earliest and latest start time."""
    return records.filter(_attack()).groupBy("dst_addr").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def attack_rate_timeline(records: DataFrame, minutes: int = 1) -> DataFrame:
    """Attack records, packets and kilobytes per destination per tumbling window of start time.

    Windows are aligned to the epoch, so the result does not depend on the session time
    zone; the grouping combines map-side, so a flooded target costs one partial row per
    task and window.
    """
    win = F.window("start_time", f"{minutes} minutes")
    return (
        records.filter(_attack())
        .groupBy("dst_addr", win.alias("_w"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.sum("packets").cast("bigint").alias("packets"),
            (F.sum("bytes") / F.lit(1024.0)).alias("kb"),
        )
        .select("dst_addr", F.col("_w.start").alias("minute"), "n", "packets", "kb")
    )


def top_attack_sources(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` source addresses sending the most attack bytes, with their share.

    One aggregation by source (map-side combined); the attack-byte total is a scalar
    subquery rather than a window, so no step gathers all sources into one partition.
    Ties are broken by address, null first.
    """
    attacks = records.filter(_attack())
    total = attacks.agg(F.sum("bytes")).scalar()
    per_source = attacks.groupBy("src_addr").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("bytes").alias("_bytes"),
        F.count_distinct("dst_addr").cast("bigint").alias("targets"),
    )
    order = [F.col("_bytes").desc(), F.col("src_addr").asc_nulls_first()]
    best = per_source.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return best.select(
        rank.cast("bigint").alias("rank"),
        "src_addr",
        "n",
        (F.col("_bytes") / F.lit(1024.0)).alias("attack_kb"),
        percent(F.col("_bytes"), total).alias("pct"),
        "targets",
    )


def episodes_of_slots(parts: DataFrame, gap: int) -> DataFrame:
    """The episode of every ``gap``-long slot of a destination's attack traffic: dst_addr, _slot, episode.

    ``parts`` has dst_addr, _slot, first_start and last_start, any number of rows a slot.
    """
    in_order = Window.partitionBy("dst_addr").orderBy("_slot")
    pause = F.unix_micros("first_start") - F.lag(F.unix_micros("last_start")).over(in_order)
    slots = parts.groupBy("dst_addr", "_slot").agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start")
    )
    opened = slots.withColumn("_opens", F.when(pause <= gap * 1_000_000, 0).otherwise(1))
    return opened.select("dst_addr", "_slot", F.sum("_opens").over(in_order).alias("episode"))


def attack_episodes(records: DataFrame, gap: int = 60) -> DataFrame:
    """Attack traffic per destination, split where nothing starts for more than ``gap`` seconds.

    Records that start within one ``gap``-long slot always belong together, so records are
    first added up per slot and source; only slots, whose number depends on the time
    covered and not on the traffic, are put in order per destination.
    """
    slot = F.floor(F.unix_micros("start_time") / F.lit(gap * 1_000_000)).alias("_slot")
    parts = materialize(
        records.filter(_attack())
        .groupBy("dst_addr", slot, "src_addr")
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.count(F.lit(1)).alias("records"),
            F.sum("packets").alias("packets"),
            F.sum("bytes").alias("bytes"),
        ),
        "attack_slots",
    )
    per_source = (
        parts.join(episodes_of_slots(parts, gap), ["dst_addr", "_slot"])
        .groupBy("dst_addr", "episode", "src_addr")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            *[F.sum(c).alias(c) for c in ("records", "packets", "bytes")],
        )
    )
    return per_source.groupBy("dst_addr", "episode").agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("packets").cast("bigint").alias("packets"),
        (F.sum("bytes") / F.lit(1024.0)).alias("kb"),
        F.count("src_addr").cast("bigint").alias("sources"),
    )
