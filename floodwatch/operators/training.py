"""Inputs for training a detector: balanced samples, and features of the traffic just before a record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balanced_sample(records: DataFrame, k: int = 1000, seed: int = 7) -> DataFrame:
    """``k`` records of each class, drawn at random without replacement, with their ``weight``.

    The records with the ``k`` smallest hashes of seed and id are taken, so a task sends
    no more than its own ``k`` smallest of each class, and the same records give the same sample in
    any order. Copies (equal ids) count once. A class of ``k`` records or fewer is taken
    whole. Weights add up to the class's number of records.
    """
    order = Window.partitionBy("is_ddos").orderBy(F.xxhash64(F.lit(seed), "record_id"), "record_id")
    drawn = records.withColumn("_place", F.dense_rank().over(order)).filter(F.col("_place") <= k).drop("_place")
    sizes = records.groupBy("is_ddos").agg(F.count_distinct("record_id").alias("_size"))
    weight = F.col("_size") / F.least(F.col("_size"), F.lit(k))
    return drawn.dropDuplicates(["record_id"]).join(F.broadcast(sizes), "is_ddos").select(*records.columns, weight.alias("weight"))


def _recent(rows: DataFrame, key: str, other: str, names: dict[str, str], seconds: int) -> DataFrame:
    """Add sums over the rows with the same ``key`` that started up to ``seconds`` earlier.

    ``names`` maps ``n``, ``bytes`` and ``others`` (distinct values of ``other``) to column names.
    A row adds to the running sums when it starts and is taken off when it leaves the window;
    for the distinct values it is taken off already when the next row with its value starts.
    Time is cut into slots as long as the window, so a row matters to its own slot and
    the next, and no task has more than two slots of one key.
    """
    span = seconds * 1_000_000
    slot = F.floor(F.col("t") / span)
    known = rows.filter(F.col(key).isNotNull())
    placed = known.select(F.struct("*").alias("row"), key, other, "t", "bytes", slot.alias("own"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    following = F.lead("t").over(Window.partitionBy(key, "slot", other).orderBy("t"))
    until = F.least(F.coalesce(following, F.col("t") + span), F.col("t") + span)
    value = F.when(F.col(other).isNotNull(), 1).otherwise(0)
    nothing = F.lit(0)

    def event(at, n, size, others, row=None):
        return F.struct(
            at.alias("at"), n.alias("n"), size.alias("size"), others.alias("others"),
            (F.when(F.col("own") == F.col("slot"), F.col("row")) if row else F.when(F.lit(False), F.col("row"))).alias("row"),
        )

    events = F.array(
        event(F.col("t"), F.lit(1), F.col("bytes"), value, row=True),
        event(F.col("t") + span, F.lit(-1), -F.col("bytes"), nothing),
        event(F.col("until"), nothing, nothing.cast("bigint"), -value),
    )
    moved = placed.withColumn("until", until).select(key, "slot", F.explode(F.filter(events, lambda e: e["at"] < (F.col("slot") + 1) * span)).alias("e"))
    before = Window.partitionBy(key, "slot").orderBy("e.at").rangeBetween(Window.unboundedPreceding, -1)
    sums = {"n": "e.n", "bytes": "e.size", "others": "e.others"}
    found = moved.select("e.row", *[F.coalesce(F.sum(sums[c]).over(before), nothing).cast("bigint").alias(name) for c, name in names.items()])
    found = found.filter("row is not null").select("row.*", *names.values())
    unknown = rows.filter(F.col(key).isNull()).select("*", *[F.lit(None).cast("bigint").alias(name) for name in names.values()])
    return found.unionByName(unknown)


def recent_traffic(records: DataFrame, seconds: int = 60) -> DataFrame:
    """Per record, the traffic of its target and of its source in the ``seconds`` before it.

    Copies (equal ids) count once. Records that start at the same instant do not see one
    another, and labels play no part, so the features are free of later knowledge.
    """
    rows = records.select("record_id", "is_ddos", F.unix_micros("start_time").alias("t"), "dst_addr", "src_addr", "bytes").dropDuplicates(["record_id"])
    of_target = _recent(rows, "dst_addr", "src_addr", {"n": "dst_records", "bytes": "dst_bytes", "others": "dst_sources"}, seconds)
    of_source = _recent(of_target, "src_addr", "dst_addr", {"n": "src_records", "others": "src_targets"}, seconds)
    return of_source.select("record_id", "is_ddos", "dst_records", "dst_bytes", "dst_sources", "src_records", "src_targets")
