"""Guarded arithmetic: ratios that never divide by zero and shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the denominator is positive, else 0.0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator)


def percent(part: Column, total: Column) -> Column:
    """``100 * part / total``, null when the total is 0 or null."""
    return F.when(total != 0, F.lit(100.0) * part / total)


def percent_of_total(df: DataFrame, measure: str, name: str = "pct") -> DataFrame:
    """Add each row's share of the column total, times 100 (null when the total is 0).

    For aggregated tables of bounded size (a row per class, protocol or service): the
    total is a window over the whole table, which Spark evaluates in one partition.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(name, percent(F.col(measure), total))
