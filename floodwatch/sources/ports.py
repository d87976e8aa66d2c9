"""The port catalogue: ``port,protocol,description`` lines parsed into a service table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.functions.parsing import DIGITS_PATTERN, field, split_fields, strict_long
from floodwatch.schema import PORT_MIN_FIELDS

MAX_PORT = 65535


def parse_port_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed catalogue rows ``(port, protocol, description)``; bad lines are dropped.

    Quotes are deleted before splitting on ``,``, so a description stops at its first
    comma. Headers, port ranges such as ``6000-6063`` and lines without a description
    drop out. The protocol is lower-cased; repeated keys are kept.
    """
    keep = ["line_no"] if keep is None else keep
    f = split_fields(F.col("value"), ",")
    parsed = lines.withColumn("_f", f).withColumn("port", strict_long(field(F.col("_f"), 0)))
    return parsed.filter((F.size("_f") >= PORT_MIN_FIELDS) & F.col("port").isNotNull()).select(
        *keep,
        "port",
        F.lower(field(F.col("_f"), 1)).alias("protocol"),
        field(F.col("_f"), 2).alias("description"),
    )


def port_catalogue_duplicates(catalogue: DataFrame) -> DataFrame:
    """Services listed on two or more catalogue lines, with their copies and distinct texts."""
    return (
        catalogue.groupBy("port", "protocol")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("description").alias("descriptions"),
        )
        .filter(F.col("copies") >= 2)
        .select("port", "protocol", F.col("copies").cast("bigint"), F.col("descriptions").cast("bigint"))
    )


def port_catalogue_dedup(catalogue: DataFrame) -> DataFrame:
    """One row per service with its greatest description in code-point order."""
    return catalogue.groupBy("port", "protocol").agg(F.max("description").alias("description"))


def expand_port_catalogue(lines: DataFrame) -> DataFrame:
    """One row per service, listed alone or within a port range such as ``6000-6063``.

    ``from_range`` is true where only ranges list the service. A line for the single port
    wins over ranges; among equals the greatest description stays.
    """
    f = F.col("_f")
    ends = F.split(field(f, 0), "-", -1)
    first, last = (strict_long(F.get(ends, i), DIGITS_PATTERN) for i in (0, 1))
    is_range = (F.size(ends) == 2) & (first <= last) & (last <= MAX_PORT)
    single = strict_long(field(f, 0))
    listed = F.when(single.isNotNull(), F.array(single)).when(is_range, F.sequence(first, last))
    rows = (
        lines.select(split_fields(F.col("value"), ",").alias("_f"))
        .filter(F.size("_f") >= PORT_MIN_FIELDS)
        .select(
            F.explode(listed).alias("port"),
            F.lower(field(f, 1)).alias("protocol"),
            field(f, 2).alias("description"),
            single.isNull().alias("_range"),
        )
    )
    return rows.groupBy("port", "protocol").agg(
        F.coalesce(F.max(F.when(~F.col("_range"), F.col("description"))), F.max("description")).alias("description"),
        F.bool_and("_range").alias("from_range"),
    )
