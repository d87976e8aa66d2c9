"""How far two samples of the same series lie apart, exactly and without a global sort.

The distance is the greatest difference between the two cumulative shares (the
two-sample Kolmogorov-Smirnov statistic): 0 for equal series, 1 for series that do not
overlap, unchanged by any rising transformation of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodwatch.session import materialize


def series_distance(left: DataFrame, right: DataFrame, by: str = "feature", value: str = "value") -> DataFrame:
    """Per series ``(by, n_left, n_right, distance)``; null distance where a side is empty.

    Both sides are counted per distinct value first, so a frequent value costs one row.
    The counts are range-partitioned and written; a running sum inside each range, plus
    the totals of the ranges before it (one row per range and series), gives the
    cumulative counts. No task sees more than one range of a series.
    """
    sides = left.select(by, value, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(by, value, F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    counts = sides.groupBy(by, value).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    ranged = counts.repartitionByRange(by, value).withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, "value_ranges")

    whole = Window.partitionBy(by)
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(by, "range").agg(F.sum("l").alias("l"), F.sum("r").alias("r")).select(
        by,
        "range",
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in "lr"],
        *[F.sum(s).over(whole).alias(f"{s}_all") for s in "lr"],
    )
    running = Window.partitionBy(by, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    upto = ranged.select(by, "range", *[F.sum(s).over(running).alias(s) for s in "lr"])
    shares = [(F.col(s) + F.col(f"{s}_before")) / F.nullif(F.col(f"{s}_all"), F.lit(0)) for s in "lr"]
    return upto.join(sizes, [by, "range"]).groupBy(by).agg(
        F.max("l_all").alias("n_left"), F.max("r_all").alias("n_right"), F.max(F.abs(shares[0] - shares[1])).alias("distance")
    )
