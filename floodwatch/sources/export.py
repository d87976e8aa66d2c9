"""Summary tables written as space-delimited text with a header, for charting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_summary(df: DataFrame, path: str) -> None:
    """Write a small summary table as one space-delimited CSV file with a header to the new folder ``path``.

    Summary tables are bounded (a row per class, protocol, top service, top target or
    series), so they are gathered into a single part file.
    """
    df.coalesce(1).write.option("sep", " ").option("header", True).csv(path)


def read_summary(spark, path: str) -> DataFrame:
    """Read back a table written by :func:`export_summary` (all columns as text)."""
    return spark.read.option("sep", " ").option("header", True).csv(path)
