"""Feature distributions of any period from stored hourly statistics.

An hour's statistics are small and mergeable: count, mean, squared deviations and a quantile
sketch per class and feature. Records that land late add further rows for their own hour,
and a period's distribution is the merger of its hours' rows, without reading a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.operators.stats import SERIES, record_features

HOUR_US = 3_600_000_000
SKETCH_SIZE = 1024


def hourly_statistics(records: DataFrame) -> DataFrame:
    """Per UTC hour of start time, class and feature: n, mean, squares and sketch."""
    hour = F.timestamp_micros((F.floor(F.unix_micros("start_time") / HOUR_US) * HOUR_US).cast("bigint"))
    values = record_features(records.withColumn("hour", hour), "hour")
    return values.groupBy("hour", *SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count(F.lit(1))).alias("squares"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )


def add_hourly_statistics(records: DataFrame, path: str) -> None:
    """Append the statistics of newly landed records to the table at ``path``."""
    hourly_statistics(records).write.mode("append").parquet(path)


def read_hourly_statistics(spark: SparkSession, path: str) -> DataFrame:
    """All rows added to the table at ``path``."""
    return spark.read.parquet(path)


def period_profile(statistics: DataFrame, hours: int = 3) -> DataFrame:
    """For every hour with records, the distributions over it and the ``hours - 1`` before it.

    n, mean and stddev are exact; the quartiles may be off by about half a percent in rank.
    """
    last = F.explode(F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda i: F.timestamp_micros((F.unix_micros("hour") + i * HOUR_US).cast("bigint"))))
    present = statistics.select(F.col("hour").alias("last_hour")).distinct()
    rows = statistics.withColumn("last_hour", last).join(present, "last_hour", "left_semi")
    total = F.sum("n")
    merged = rows.groupBy("last_hour", *SERIES).agg(
        total.alias("n"), (F.sum(F.col("n") * F.col("mean")) / total).alias("mean"),
        F.collect_list(F.struct("n", "mean", "squares")).alias("parts"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    # Deviations from the common mean: those within the hours and those of the hours' means.
    squares = F.aggregate("parts", F.lit(0.0), lambda s, p: s + p["squares"] + p["n"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean")))
    quartiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return merged.withColumn("q", quartiles).select(
        "last_hour", *SERIES, F.col("n").cast("bigint").alias("n"), "mean", F.sqrt(squares / F.col("n")).alias("stddev"),
        *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))],
    )
