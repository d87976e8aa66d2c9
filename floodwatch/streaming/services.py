"""Running attack counts per service while labelled records land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floodwatch.operators.services import service_counts
from floodwatch.schema import FLOW_RECORD_SCHEMA
from floodwatch.sources.records import valid_records
from floodwatch.streaming.live import start_query


def read_record_files(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed flow records from Parquet files in ``landing`` (folder or glob)."""
    reader = spark.readStream.schema(FLOW_RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def running_service_counts(records: DataFrame) -> DataFrame:
    """Attack records per service over valid records, as a streaming aggregation."""
    return service_counts(valid_records(records))


def start_service_counts(
    records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Update the per-service counts each batch; state lives in the checkpoint."""
    return start_query(running_service_counts(records), sink, checkpoint, trigger=trigger)
