"""The addresses that receive most live traffic, hour by hour, in bounded memory.

Every hour has a summary of at most ``counters`` addresses. When more arrive, the smallest
counts are given up and their size is taken off the others, so a count is too low by at
most the hour's bytes divided by ``counters``. Summaries of tasks and batches add up under
the same bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from floodwatch.streaming.live import latest_per_key, live_records, start_query

_HOUR_US = 3_600_000_000
RANKED = "hour timestamp, addresses array<string>, volumes array<bigint>, total bigint"


def largest(volumes: pd.Series, counters: int) -> pd.Series:
    """At most ``counters`` of the summed volumes, less the largest one given up."""
    volumes = volumes.groupby(level=0).sum().sort_values(ascending=False, kind="stable")
    if len(volumes) <= counters:
        return volumes
    return (volumes.iloc[:counters] - volumes.iloc[counters]).clip(lower=0)


def _summarise(counters: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A summary per hour of all that a task reads; the row without an address has the total."""
        kept: dict[int, pd.Series] = {}
        totals: dict[int, int] = {}
        for batch in batches:
            for hour, rows in batch.to_pandas().groupby("hour"):
                volumes = rows.groupby("dst_addr")["bytes"].sum()
                totals[hour] = totals.get(hour, 0) + int(volumes.sum())
                kept[hour] = largest(pd.concat([kept[hour], volumes]) if hour in kept else volumes, counters)
        for hour, volumes in kept.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([hour] * (len(volumes) + 1), pa.int64()), pa.array([None, *volumes.index], pa.string()),
                    pa.array([totals[hour], *volumes], pa.int64()),
                ],
                names=["hour", "dst_addr", "bytes"],
            )

    return summarise


def _merge(counters: int, k: int):
    def merge(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        addresses, volumes, total = state.get if state.exists else ([], [], 0)
        rows = pd.concat(frames)
        total += int(rows.loc[rows["dst_addr"].isna(), "bytes"].sum())
        new = rows.dropna(subset=["dst_addr"]).set_index("dst_addr")["bytes"]
        kept = largest(pd.concat([pd.Series(volumes, index=addresses, dtype="int64"), new]), counters)
        state.update((list(kept.index), [int(v) for v in kept], total))
        first = sorted(zip(kept, kept.index), key=lambda r: (-r[0], r[1].encode()))[:k]
        yield pd.DataFrame(
            {
                "hour": [pd.Timestamp(key[0], unit="us", tz="UTC")], "addresses": [[a for _, a in first]],
                "volumes": [[int(v) for v, _ in first]], "total": [total],
            }
        )

    return merge


def hourly_targets(records: DataFrame, k: int = 5, counters: int = 4000) -> DataFrame:
    """Per hour of arrival, the ``k`` addresses with most bytes so far, as a stream of updates.

    ``records`` are parsed live records; those of 0 bytes or less are ignored. A task sends one
    summary per hour, so the busiest address costs one row a task.
    """
    hour = F.floor(F.unix_micros("arrival_time") / _HOUR_US) * _HOUR_US
    sent = records.filter("bytes > 0 and dst_addr is not null and arrival_time is not null").select(hour.alias("hour"), "dst_addr", "bytes")
    parts = sent.mapInArrow(_summarise(counters), "hour bigint, dst_addr string, bytes bigint")
    return parts.groupBy("hour").applyInPandasWithState(
        _merge(counters, k), RANKED, "addresses array<string>, volumes array<bigint>, total bigint", "update", GroupStateTimeout.NoTimeout
    )


def start_hourly_targets(
    lines: DataFrame, sink: str, checkpoint: str, k: int = 5, counters: int = 4000, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the hourly top targets of the live feed up to date; :func:`read_hourly_targets` reads them."""
    return start_query(hourly_targets(live_records(lines), k, counters), sink, checkpoint, trigger=trigger)


def read_hourly_targets(batches: DataFrame) -> DataFrame:
    """(hour, rank, dst_addr, kb, hour_kb) from the latest update of every hour."""
    latest = latest_per_key(batches, ["hour"])
    return latest.select("hour", "total", F.posexplode(F.arrays_zip("addresses", "volumes")).alias("at", "top")).select(
        "hour", (F.col("at") + 1).cast("bigint").alias("rank"), F.col("top.addresses").alias("dst_addr"),
        (F.col("top.volumes") / 1024.0).alias("kb"), (F.col("total") / 1024.0).alias("hour_kb"),
    )
