"""Ingest jobs: parse raw capture and live text, report line quality, sample, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.operators import flows, services, stats, traffic
from floodwatch.plans.catalogue import ingest_port_catalogue
from floodwatch.plans.records import valid_flow_records
from floodwatch.session import fresh_dir, read_table
from floodwatch.sources import capture, export, live, sampling


def ingest_capture_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every capture line into typed records and write them as a table.

    Returns the written table, read back.
    """
    path = fresh_dir(spark, "records")
    records = capture.parse_capture_lines(read_table(spark, data_dir, "capture_lines"))
    capture.write_records(records, path)
    return spark.read.parquet(path)


def capture_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: kept lines, drops by reason, repeated lines."""
    return capture.capture_quality_report(read_table(spark, data_dir, "capture_lines"))


def ingest_live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed live records parsed from the live feed table."""
    return live.parse_live_lines(read_table(spark, data_dir, "live_lines"))


def live_line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live feed quality: kept lines, drops by reason, untimed and resent lines."""
    return live.live_line_quality_report(read_table(spark, data_dir, "live_lines"))


def sample_capture_files(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = 42,
    single_file: bool = False,
    path: str | None = None,
) -> DataFrame:
    """A seeded sample of raw capture lines, written as text per capture file.

    ``single_file`` writes one part file per capture file's folder. The text goes to
    ``path``, by default a new folder beside the checkpoints.
    """
    lines = read_table(spark, data_dir, "capture_lines")
    sample = sampling.sample_lines(lines, fraction, seed)
    sampling.write_sample(sample, path or fresh_dir(spark, "capture_sample"), single_file=single_file)
    return sample.select("line_id", "file_name", "line_no", "value")


def sampled_class_share(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Class counts and shares estimated from a seeded sample of the capture lines."""
    lines = read_table(spark, data_dir, "capture_lines")
    share = traffic.class_share(capture.parse_capture_lines(sampling.sample_lines(lines, fraction, seed)))
    return share.select(
        "traffic_class", F.round(F.col("n") / F.lit(fraction)).cast("bigint").alias("n_est"), "pct"
    )


def export_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write class, protocol, service, target and distribution summaries for charting.

    Returns one row per written table: its name, folder and row count read back.
    """
    records = valid_flow_records(spark, data_dir)
    catalogue = ingest_port_catalogue(spark, data_dir)
    root = fresh_dir(spark, "summaries")
    ranked = services.rank_services(services.label_services(services.service_counts(records), catalogue))
    tables = {
        "traffic": traffic.class_share(records),
        "protocols": traffic.protocol_share(records),
        "services": services.top_services(ranked, 2),
        "ips": traffic.target_traffic(traffic.destination_bytes(records), 5),
        "distributions": stats.feature_profile(stats.record_features(records)).unionByName(
            flows.flow_rate_profile(flows.flow_rollup(records))
        ),
    }
    written = None
    for name, df in tables.items():
        path = f"{root}/{name}"
        export.export_summary(df, path)
        counted = export.read_summary(spark, path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        counted = counted.select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows")
        written = counted if written is None else written.unionByName(counted)
    return written
