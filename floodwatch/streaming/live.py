"""Live detection on a stream of unlabelled capture lines.

The stream is parsed with the batch parser, keyed by flow, and aggregated in Spark's
state store: per flow, lifetime totals of packets, bytes and duration (zero durations
included) and the latest record's values, latest meaning greatest by (start time,
sequence number, arrival time, line id) with nulls lowest. A late record therefore adds
to the totals without replacing the latest values, and the result does not depend on
how the input is cut into micro-batches. Each micro-batch emits the flows it changed,
scored against the attack profile; a sink keyed by batch id makes re-executed batches
idempotent, and the checkpoint lets a restarted query resume with its state intact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from floodwatch.functions.ratios import ratio_or_zero
from floodwatch.functions.scoring import DEFAULT_PROFILE, AttackProfile, flagged, score
from floodwatch.schema import FLOW_KEY, LIVE_LINE_SCHEMA
from floodwatch.sources.live import parse_live_lines

LATEST = ["packets", "bytes", "duration", "rate"]
TOTALS = ["total_packets", "total_bytes", "total_duration"]
STATE_COLUMNS = [*FLOW_KEY, *LATEST, *TOTALS]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of executor memory.

    Per-flow state grows with the number of flows ever seen; RocksDB keeps it off the
    JVM heap and checkpoints only changed files. Set before starting a query; a query
    restarted from a checkpoint must keep the provider it started with.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def read_live_files(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of live lines ``(line_id, arrival_time, value)`` from Parquet files.

    ``landing`` is a folder (or glob) where the feed lands files; each micro-batch takes
    all new files, or the oldest ``files_per_batch`` of them. Files can be replayed, so a
    restarted query loses nothing.
    """
    reader = spark.readStream.schema(LIVE_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def read_live_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream of live lines from a text socket, stamped with their arrival time.

    A socket cannot replay, so this source suits demonstrations; production feeds
    should land files (or use a replayable broker) to recover without loss.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return lines.select(
        F.lit(None).cast("bigint").alias("line_id"), F.current_timestamp().alias("arrival_time"), "value"
    )


def live_records(lines: DataFrame) -> DataFrame:
    """Typed live records from a stream (or table) of live lines."""
    return parse_live_lines(lines)


def _order_key() -> Column:
    return F.struct("stime", "seq", "arrival_time", "line_id")


def _flow_totals() -> list[Column]:
    return [
        F.max_by(F.struct(*LATEST), _order_key()).alias("_latest"),
        F.sum("packets").alias("total_packets"),
        F.sum("bytes").alias("total_bytes"),
        F.sum("duration").alias("total_duration"),
    ]


def flow_state(records: DataFrame, count: bool = False) -> DataFrame:
    """Per-flow state: latest record's values and lifetime totals, with ``count`` also ``records``.

    A streaming aggregation with partial (map-side) aggregation, so a flow holding a
    large share of the traffic costs one partial row per task, not one row per record.
    """
    more = [F.count(F.lit(1)).alias("records")] if count else []
    agg = records.groupBy(*FLOW_KEY).agg(*_flow_totals(), *more)
    return agg.select(*FLOW_KEY, *[F.col(f"_latest.{c}").alias(c) for c in LATEST], *TOTALS, *(["records"] if count else []))


def windowed_flow_state(records: DataFrame, minutes: int = 1, max_delay_hours: int = 2) -> DataFrame:
    """Flow state per window of start time, from that window's records alone.

    Adds ``window_start`` and ``records``. Only records that arrive up to
    ``max_delay_hours`` after their start count, late ones in their own window; those
    without a start time or with one after their arrival do not. A watermark of the same
    length closes windows and drops their state, so state does not grow with the feed's
    age. Records must be read roughly in order of arrival.
    """
    delay = F.unix_micros("arrival_time") - F.unix_micros("stime")
    # Filtered first: a start time in the future must not move the watermark.
    counted = records.filter(delay.between(0, max_delay_hours * 3_600_000_000))
    windows = counted.withWatermark("stime", f"{max_delay_hours} hours").groupBy(
        F.window("stime", f"{minutes} minutes"), *FLOW_KEY
    )
    agg = windows.agg(*_flow_totals(), F.count(F.lit(1)).alias("records"))
    latest = [F.col(f"_latest.{c}").alias(c) for c in LATEST]
    return agg.select(F.col("window.start").alias("window_start"), *FLOW_KEY, *latest, *TOTALS, "records")


def score_flows(state: DataFrame, profile: AttackProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``score`` and ``predicted`` to flow state rows.

    The record terms use the latest record; the byte rate is its bytes over its
    duration, and the flow rates are totals over total duration, each 0 when the
    duration is not positive.
    """
    feats = {
        "packets": F.col("packets"),
        "bytes": F.col("bytes"),
        "rate": F.col("rate"),
        "byte_rate": ratio_or_zero(F.col("bytes"), F.col("duration")),
        "flow_rate": ratio_or_zero(F.col("total_packets"), F.col("total_duration")),
        "flow_byte_rate": ratio_or_zero(F.col("total_bytes"), F.col("total_duration")),
    }
    scored = state.withColumn("score", score(profile, F.col("dst_port"), F.col("dst_addr"), feats))
    return scored.withColumn("predicted", flagged(F.col("score"), profile.threshold))


def batch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer storing each micro-batch under ``<path>/batch_id=<id>``.

    Rewriting a batch id replaces that folder, so a batch re-executed after a failure
    does not duplicate rows. Empty batches (idle triggers) write nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def wait_for_rows(query: StreamingQuery, rows: int, extra_batches: int = 0, deadline_s: float = 300.0) -> None:
    """Block until ``query`` has read ``rows`` input rows, then ``extra_batches`` more batches.

    It gives up when no batch ends for ``deadline_s`` seconds, however long all of them take. For queries whose processing-time timers keep scheduling batches, where
    ``processAllAvailable`` would not return.
    """
    import time

    moved, done_at = time.time(), None
    read: dict[int, int] = {}  # by batch id, since Spark only keeps the last batches' progress
    while time.time() - moved < deadline_s:
        ended = len(read)
        if query.exception() is not None:
            raise query.exception()
        for p in query.recentProgress:
            read[p["batchId"]] = max(p["numInputRows"], read.get(p["batchId"], 0))
        if len(read) > ended:
            moved = time.time()
        last = max(read, default=-1)
        if sum(read.values()) >= rows and done_at is None:
            done_at = last
        if done_at is not None and last >= done_at + extra_batches:
            return
        time.sleep(0.1)
    raise TimeoutError(f"streaming query did not read {rows} rows: no batch ended for {deadline_s} s")


def start_query(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into a batch-keyed Parquet sink with a checkpoint.

    ``trigger`` defaults to one-second micro-batches; pass ``{"availableNow": True}``
    to drain what has landed and stop.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(batch_sink(sink))
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_console_alerts(
    lines: DataFrame, checkpoint: str, profile: AttackProfile = DEFAULT_PROFILE, rows: int = 10
) -> StreamingQuery:
    """Live detection printing each micro-batch's first ``rows`` scored flows to the console."""
    scored = score_flows(flow_state(live_records(lines)), profile)
    writer = scored.writeStream.outputMode("update").format("console").option("numRows", rows)
    return writer.option("truncate", False).option("checkpointLocation", checkpoint).start()


def start_live_detection(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    profile: AttackProfile = DEFAULT_PROFILE,
    trigger: dict | None = None,
    count: bool = False,
) -> StreamingQuery:
    """Live detection: parse, keep flow state, score and flag changed flows per batch.

    With ``count`` every row also tells how many ``records`` its flow has had.
    """
    return start_query(score_flows(flow_state(live_records(lines), count), profile), sink, checkpoint, trigger=trigger)


def start_windowed_detection(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    profile: AttackProfile = DEFAULT_PROFILE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Live detection per minute of start time; :func:`attack_rate_by_window` sums it up."""
    scored = score_flows(windowed_flow_state(live_records(lines)), profile)
    return start_query(scored, sink, checkpoint, trigger=trigger)


def attack_rate_by_window(batches: DataFrame) -> DataFrame:
    """Per window: its records, its flows, and how many of them the profile flags."""
    flows = latest_per_key(batches, ["window_start", *FLOW_KEY])
    counts = flows.groupBy("window_start").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("flows"),
        F.count_if("predicted").alias("flagged"),
    )
    return counts.withColumn("flagged_pct", F.lit(100.0) * F.col("flagged") / F.col("flows"))


def start_flow_state(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-flow running state of the live feed, emitting changed flows per batch."""
    return start_query(flow_state(live_records(lines)), sink, checkpoint, trigger=trigger)


def start_live_records(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed live records appended to a Parquet table (exactly once via the file sink)."""
    writer = live_records(lines).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """Every row written to a batch-keyed sink, with its ``batch_id``."""
    return spark.read.parquet(sink)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of its last batch: the current state of an update-mode sink."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return batches.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --- Idle flows -------------------------------------------------------------------

IDLE_OUTPUT_SCHEMA = (
    "src_addr string, src_port long, dst_addr string, dst_port long, protocol string, "
    "packets long, bytes long, duration double, rate double, "
    "total_packets long, total_bytes long, total_duration double, is_idle boolean"
)
# All flows of a bucket, as an Arrow stream.
IDLE_STATE_SCHEMA = "flows binary"
_ORDER = ["o_has_stime", "o_stime", "o_has_seq", "o_seq", "o_arrival", "o_line"]
_PARTIAL_SCHEMA = IDLE_OUTPUT_SCHEMA.removesuffix(", is_idle boolean") + (
    ", o_has_stime boolean, o_stime long, o_has_seq boolean, o_seq long, o_arrival long, o_line long"
)
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
_PARTIAL_ARROW = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, _PARTIAL_SCHEMA.split(", "))])
# What a bucket remembers of a flow: also whether it is idle, and when it becomes so.
_STORED_ARROW = _PARTIAL_ARROW.append(pa.field("is_idle", pa.bool_())).append(pa.field("due", pa.int64()))


def _with_order_columns(records: DataFrame) -> DataFrame:
    return records.select(
        *FLOW_KEY,
        *LATEST,
        *[F.col(c.removeprefix("total_")).alias(c) for c in TOTALS],
        F.col("stime").isNotNull().alias("o_has_stime"),
        F.coalesce(F.unix_micros("stime"), F.lit(0)).alias("o_stime"),
        F.col("seq").isNotNull().alias("o_has_seq"),
        F.coalesce(F.col("seq"), F.lit(0)).alias("o_seq"),
        F.coalesce(F.unix_micros("arrival_time"), F.lit(0)).alias("o_arrival"),
        F.coalesce(F.col("line_id"), F.lit(0)).alias("o_line"),
    )


def _partial_flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per flow for all that a task reads: sums, and the values of the latest record."""
    parts = []
    for batch in batches:
        parts.append(_joined_flows(batch.to_pandas()))
        if len(parts) == 20:
            parts = [_joined_flows(pd.concat(parts))]
    if parts:
        yield pa.RecordBatch.from_pandas(_joined_flows(pd.concat(parts)), schema=_PARTIAL_ARROW, preserve_index=False)


def _joined_flows(rows: pd.DataFrame, sums: list[str] = TOTALS) -> pd.DataFrame:
    rows = rows.sort_values(_ORDER, kind="stable").reset_index(drop=True)
    added = rows.groupby(FLOW_KEY, dropna=False)[sums].transform("sum")
    latest = ~rows.duplicated(FLOW_KEY, keep="last")
    return rows.assign(**{c: added[c] for c in sums})[latest]


def _stored(flows: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _STORED_ARROW, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(pa.Table.from_pandas(flows, schema=_STORED_ARROW, preserve_index=False))
    return sink.getvalue().to_pybytes()


def _idle_update(timeout_ms: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        rows = [] if state.hasTimedOut else [b.assign(is_idle=False, due=now + timeout_ms, fresh=1) for b in batches]
        if state.exists:
            # Last, so that of equally late records the one seen first stays the latest.
            rows.append(pa.ipc.open_stream(bytes(state.get[0])).read_pandas().assign(fresh=0))
        flows = _joined_flows(pd.concat(rows), [*TOTALS, "fresh"])
        fresh = flows["fresh"] > 0
        gone = ~fresh & ~flows["is_idle"] & (flows["due"] < now)
        flows = flows.assign(is_idle=~fresh & (flows["is_idle"] | gone), due=flows["due"].where(~fresh, now + timeout_ms))
        state.update((_stored(flows),))
        waiting = flows["due"][~flows["is_idle"]]
        if len(waiting):
            state.setTimeoutDuration(max(1, int(waiting.min()) - now))
        changed = flows[fresh | gone]
        yield changed.assign(**{c: changed[c].where(~changed["is_idle"], 0) for c in LATEST})[_IDLE_COLS]

    return update


_IDLE_COLS = [c.split()[0] for c in IDLE_OUTPUT_SCHEMA.split(", ")]


def flow_state_with_idle(records: DataFrame, timeout_ms: int = 1, buckets: int = 256) -> DataFrame:
    """Flow state rows, plus one row when a known flow receives nothing in a batch.

    An idle row keeps the flow's totals and resets its latest values to 0, so it can be
    re-scored; it is emitted once, when the flow goes idle, since its score stays the
    same until the flow's next record. Each task first adds up its records of a flow, so a
    busy flow is one row per task, not one per record. Uses ``applyInPandasWithState`` with a
    processing-time timeout, so run it with a processing-time trigger.

    Flows are dealt by a hash to ``buckets``, whose state is updated in one Python call each: a
    call per flow would take some 20 ms. A bucket's state is rewritten when one of its flows changes,
    so feeds with more than some ten thousand flows per bucket call for more buckets. A query
    restarted from a checkpoint must keep their number.
    """
    keyed = _with_order_columns(records).mapInArrow(_partial_flows, _PARTIAL_SCHEMA)
    dealt = keyed.withColumn("bucket", F.pmod(F.xxhash64(*FLOW_KEY), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInPandasWithState(
        _idle_update(timeout_ms),
        IDLE_OUTPUT_SCHEMA,
        IDLE_STATE_SCHEMA,
        "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


def start_idle_detection(
    lines: DataFrame, sink: str, checkpoint: str, profile: AttackProfile = DEFAULT_PROFILE, trigger: dict | None = None
) -> StreamingQuery:
    """Live detection that also re-scores flows that went idle in a batch."""
    scored = score_flows(flow_state_with_idle(live_records(lines)), profile)
    return start_query(scored, sink, checkpoint, trigger=trigger)
