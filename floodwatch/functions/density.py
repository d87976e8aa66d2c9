"""Normal density curves on an even grid, for charting fitted distributions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def density_curve(
    fits: DataFrame, by: list[str], points: int = 101, mean: str = "mean", stddev: str = "stddev"
) -> DataFrame:
    """``points`` samples of each fitted normal density from 0 to ``mean + 3 * stddev``.

    One output row per (fit, i) with ``x = i * (mean + 3 * stddev) / (points - 1)`` and
    ``density = exp(-((x - mean) / stddev)^2 / 2) / (stddev * sqrt(2 * pi))``. Fits
    with a null or zero deviation give no points. The grid is generated per fit row with
    ``sequence``, so the work stays with the (small) fits table's partitions.
    """
    m, s = F.col(mean), F.col(stddev)
    steps = F.lit(float(points - 1))
    grid = (
        fits.filter(s > 0)
        .select(*by, m.alias("_m"), s.alias("_s"))
        .withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(points - 1).cast("bigint"))))
        .withColumn("x", F.col("i") * (F.col("_m") + F.lit(3.0) * F.col("_s")) / steps)
    )
    z = (F.col("x") - F.col("_m")) / F.col("_s")
    return grid.select(
        *by,
        "i",
        "x",
        (F.exp(F.lit(-0.5) * F.pow(z, F.lit(2.0))) / (F.col("_s") * F.lit(math.sqrt(2 * math.pi)))).alias(
            "density"
        ),
    )
