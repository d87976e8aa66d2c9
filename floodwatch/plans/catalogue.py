"""Jobs over the port catalogue and attacked services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodwatch.operators import services
from floodwatch.plans.records import valid_flow_records
from floodwatch.session import materialize, read_table
from floodwatch.sources import ports


def ingest_port_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed catalogue lines ``(line_no, port, protocol, description)``."""
    return ports.parse_port_lines(read_table(spark, data_dir, "port_lines"))


def port_catalogue_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services listed on more than one catalogue line."""
    return ports.port_catalogue_duplicates(ingest_port_catalogue(spark, data_dir))


def port_catalogue_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One description per service, the greatest in code-point order."""
    return ports.port_catalogue_dedup(ingest_port_catalogue(spark, data_dir))


def service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack records per service (destination port and protocol)."""
    return services.service_counts(valid_flow_records(spark, data_dir))


def label_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacked services matched to catalogue descriptions."""
    return services.label_services(service_counts(spark, data_dir), ingest_port_catalogue(spark, data_dir))


def rank_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled attacked services ranked with a fixed tie order."""
    return services.rank_services(label_services(spark, data_dir))


def top_attacked_services(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Top k labelled services with their share, plus an ``other`` row."""
    return services.top_services(rank_services(spark, data_dir), k)


def unknown_attack_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacked services missing from the catalogue."""
    return services.unknown_services(service_counts(spark, data_dir), ingest_port_catalogue(spark, data_dir))


def deduplicated_service_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacked services ranked with one description each, and their share of the ranked total."""
    labelled = services.label_services(service_counts(spark, data_dir), port_catalogue_dedup(spark, data_dir))
    return services.with_share(services.rank_services(labelled))


def expand_port_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with port ranges spelt out, written as a table and read back."""
    return materialize(ports.expand_port_catalogue(read_table(spark, data_dir, "port_lines")), "port_catalogue")
