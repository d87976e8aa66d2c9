"""Feature distributions per traffic class: series, five-number summaries, fences,
outlier trimming and Gaussian fits.

All eight series (four features x two classes) travel together in one long-format
table ``(record_id, is_ddos, feature, value)``, so each pass serves every series at
once. Per-series statistics tables have one row per series and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.operators.joins import null_safe_join
from floodwatch.operators.quantiles import approx_quantiles, exact_quantiles

SERIES = ["is_ddos", "feature"]


def record_features(records: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Four feature rows per record: packets, bytes, rate, and byte_rate when timed.

    ``byte_rate = bytes / duration`` exists only for records with a positive duration.
    """
    byte_rate = F.when(F.col("duration") > 0, F.col("bytes") / F.col("duration"))
    items = [
        ("packets", F.col("packets").cast("double")),
        ("bytes", F.col("bytes").cast("double")),
        ("rate", F.col("rate").cast("double")),
        ("byte_rate", byte_rate),
    ]
    rows = F.array(*[F.struct(F.lit(n).alias("feature"), v.alias("value")) for n, v in items])
    return (
        records.select(id_col, "is_ddos", F.inline(rows))
        .filter(F.col("value").isNotNull())
        .select(id_col, "is_ddos", "feature", "value")
    )


def five_number_summary(features: DataFrame, by: list[str] | None = None, **kwargs) -> DataFrame:
    """Exact min, quartiles and max per series at positions 0, n/4, n/2, 3n/4, n-1."""
    return exact_quantiles(features, "value", by or SERIES, **kwargs)


def iqr_fences(summary: DataFrame) -> DataFrame:
    """Add ``lower = q1 - 1.5 * IQR`` and ``upper = q3 + 1.5 * IQR`` (not clamped)."""
    iqr = F.col("q3") - F.col("q1")
    return summary.withColumn("lower", F.col("q1") - F.lit(1.5) * iqr).withColumn(
        "upper", F.col("q3") + F.lit(1.5) * iqr
    )


def trim_outliers(features: DataFrame, fences: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Series rows strictly inside their series' fences; fence values are removed.

    The fences table has one row per series and is broadcast to the feature rows.
    """
    by = by or SERIES
    bounds = F.broadcast(fences.select(*by, "lower", "upper"))
    joined = null_safe_join(features, bounds, by)
    return joined.filter((F.col("value") > F.col("lower")) & (F.col("value") < F.col("upper"))).select(
        *features.columns
    )


def fit_gaussian(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Count, mean and population standard deviation per series, in one pass."""
    by = by or SERIES
    return features.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
    )


def feature_profile_report(features: DataFrame, by: list[str] | None = None, **kwargs) -> DataFrame:
    """Per series: five-number summary, fences, and the fit of the trimmed values.

    A series trimmed to nothing keeps its row with ``n = 0`` and null mean and stddev.
    """
    by = by or SERIES
    fences = iqr_fences(five_number_summary(features, by, **kwargs))
    fit = fit_gaussian(trim_outliers(features, fences, by), by)
    report = null_safe_join(fences.withColumnRenamed("n", "n_all"), F.broadcast(fit), by, "left")
    return report.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("bigint")))


def feature_profile(features: DataFrame, by: list[str] | None = None, **kwargs) -> DataFrame:
    """Per series: count, mean and deviation after interquartile trimming."""
    by = by or SERIES
    return feature_profile_report(features, by, **kwargs).select(*by, "n", "mean", "stddev")


def approx_feature_quartiles(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Approximate quartiles per series in one pass (see :func:`approx_quantiles`)."""
    return approx_quantiles(features, "value", by or SERIES)
