"""Incremental ingest of capture files: append only files not loaded before.

The records table is partitioned by source file. Each run parses the delivered files
that the load log does not list, overwrites exactly their partitions (dynamic partition
overwrite), and only then appends their names to the log. Readers see logged files
only, so a run stopped at any point leaves the table consistent: a file written but
not logged is rewritten, not duplicated, by the next run, and a file delivered again
after it was logged adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.schema import RECORD_COLUMNS
from floodwatch.session import materialize, path_exists
from floodwatch.sources.capture import parse_capture_lines

LOG_SCHEMA = "file_name string, loaded_at timestamp"


def loaded_files(spark: SparkSession, log: str) -> DataFrame:
    """The load log: one row per capture file already in the records table."""
    if not path_exists(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.parquet(log)


def write_file_partitions(lines: DataFrame, table: str) -> None:
    """Parse ``lines`` and overwrite the records table partitions of their files."""
    records = parse_capture_lines(lines, keep=["line_id", "file_name"])
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(table)
    )


def log_files(names: DataFrame, log: str) -> None:
    """Append the files of ``names`` (``file_name``) to the load log."""
    names.select("file_name", F.current_timestamp().alias("loaded_at")).write.mode("append").parquet(log)


def ingest_new_files(spark: SparkSession, lines: DataFrame, table: str, log: str) -> DataFrame:
    """Load the delivered capture files that are not in the log; return their names.

    ``lines`` holds whole files (``file_name``, ``line_id``, ``value``...). The result has
    one row ``file_name`` per file loaded by this run; no list of files reaches the driver.
    """
    delivered = lines.select("file_name").distinct()
    new = delivered.join(loaded_files(spark, log).select("file_name"), "file_name", "left_anti")
    new = materialize(new, "new_files")
    if not new.isEmpty():
        write_file_partitions(lines.join(new, "file_name", "left_semi"), table)
        log_files(new, log)
    return new


def read_records(spark: SparkSession, table: str, log: str) -> DataFrame:
    """The records table restricted to logged files, in the ingest column order.

    A missing table, and one whose files held no parsable line, read as empty.
    """
    lines = spark.createDataFrame([], "line_id long, file_name string, value string")
    empty = parse_capture_lines(lines, keep=["line_id", "file_name"])
    if not path_exists(spark, table):
        return empty.select(*RECORD_COLUMNS)
    logged = loaded_files(spark, log).select("file_name")
    stored = spark.read.schema(empty.schema).parquet(table)
    return stored.join(logged, "file_name", "left_semi").select(*RECORD_COLUMNS)
