"""A store of analysis-ready records by start hour that holds every record once.

Sensors deliver some records again and some hours late. A batch adds the valid records
whose id the store does not hold yet. Copies of a record share its start time, so only
the hours that a batch touches are compared. Since the stored rows themselves decide what
is new, a batch that stopped half-way or comes again is completed, never doubled. Batches
of one store are added one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodwatch.schema import FLOW_RECORD_COLUMNS, FLOW_RECORD_SCHEMA
from floodwatch.session import path_exists
from floodwatch.sources.records import valid_records

#: The store's folders: whole hours since 1970 in UTC, whatever the session's time zone.
HOUR = "epoch_hour"
STORE_SCHEMA = T.StructType([*FLOW_RECORD_SCHEMA.fields, T.StructField(HOUR, T.LongType())])


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600).cast("bigint")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(root)


def add_records(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Add the batch's valid records that the store at ``root`` does not hold yet."""
    landed = valid_records(batch).select(*FLOW_RECORD_COLUMNS).withColumn(HOUR, _hour("start_time"))
    hours = F.broadcast(landed.select(HOUR).distinct())  # one row per hour that the batch touches
    held = _stored(spark, root).select(HOUR, "record_id").join(hours, HOUR, "left_semi")
    new = landed.dropDuplicates(["record_id"]).join(held, [HOUR, "record_id"], "left_anti")
    # Few files per hour; adaptive execution still splits an hour with very many records.
    new.hint("rebalance", HOUR).write.mode("append").partitionBy(HOUR).parquet(root)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored records with ``start_hour``, their start time cut down to the whole UTC hour."""
    return _stored(spark, root).select(*FLOW_RECORD_COLUMNS, F.timestamp_seconds(F.col(HOUR) * 3600).alias("start_hour"))
