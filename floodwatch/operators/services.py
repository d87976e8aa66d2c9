"""Attacked services: counts per (port, protocol), catalogue labels, ranking and top-k.

Counts are aggregated before the catalogue join, so the join sees one row per
attacked service rather than one per record. The catalogue is a fixed lookup table;
Spark broadcasts it when its measured size is under the broadcast threshold and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.functions.ratios import percent, percent_of_total
from floodwatch.schema import SERVICE_KEY


def service_counts(records: DataFrame) -> DataFrame:
    """Attack records per service: ``(port, protocol, n)``."""
    return (
        records.filter(F.col("is_ddos"))
        .groupBy(F.col("dst_port").alias("port"), "protocol")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def label_services(counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Inner match of service counts to catalogue lines on port and protocol.

    Unknown services give no row; a service listed on several catalogue lines gives one
    row per line, each carrying the service's count.
    """
    ports = catalogue.select("port", "protocol", "description")
    return counts.join(ports, SERVICE_KEY, "inner").select("port", "protocol", "n", "description")


def rank_services(labelled: DataFrame) -> DataFrame:
    """Rank labelled services by count, then description descending, port, protocol.

    The labelled table has at most one row per catalogue line, so this single ordered
    window is bounded by the catalogue's size, not by the traffic.
    """
    order = Window.orderBy(
        F.col("n").desc(), F.col("description").desc(), F.col("port").asc(), F.col("protocol").asc()
    )
    return labelled.select(
        F.row_number().over(order).cast("bigint").alias("rank"), "port", "protocol", "description", "n"
    )


def top_services(ranked: DataFrame, k: int = 2) -> DataFrame:
    """The top ``k`` ranked services labelled ``port - protocol``, plus an ``other`` row.

    Shares are of the labelled total T (not of all attack records); the remainder row
    is always present, with count T minus the top rows' counts. One global aggregation
    yields T and the top rows (at most ``k`` collected), so the ranking is evaluated
    once and an empty ranking still gives the remainder row.
    """
    top = F.col("rank") <= k
    service = F.concat_ws(" - ", F.col("port").cast("string"), F.col("protocol"))
    agg = ranked.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("_t"),
        F.coalesce(F.sum(F.when(top, F.col("n"))), F.lit(0)).alias("_top"),
        F.count_if(top).alias("_k"),
        F.collect_list(
            F.when(top, F.struct("rank", service.alias("service"), "description", "n"))
        ).alias("_rows"),
    )
    other = F.struct(
        (F.col("_k") + 1).cast("bigint").alias("rank"),
        F.lit("other").alias("service"),
        F.lit("other").alias("description"),
        (F.col("_t") - F.col("_top")).cast("bigint").alias("n"),
    )
    rows = F.concat(F.array_sort(F.col("_rows")), F.array(other))
    return agg.select("_t", F.inline(rows)).select(
        "rank", "service", "description", "n", percent(F.col("n"), F.col("_t")).alias("pct")
    )


def unknown_services(counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attacked services with no catalogue line: an anti-join on port and protocol."""
    keys = catalogue.select("port", "protocol")
    return counts.join(keys, SERVICE_KEY, "left_anti").select("port", "protocol", "n")


def with_share(ranked: DataFrame) -> DataFrame:
    """Add each ranked service's share ``pct`` of the ranked total (bounded by the catalogue)."""
    return percent_of_total(ranked, "n")
