"""An attack classifier learned from labelled records, as an alternative to the fixed profile.

A random forest looks at a record's traffic, its flow's rates and the profile's score. Labels are very uneven, so both classes get the same total weight in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodwatch.operators.detect import score_records

INPUTS = ["packets", "bytes", "duration", "rate", "byte_rate", "flow_rate", "flow_byte_rate", "src_port", "dst_port", "udp", "score"]

# The forest keeps several hundred bytes per record, a count for every tree among them, so a task gets no more records than this.
TASK_RECORDS = 200_000


def _spread(records: DataFrame, total: int, limit: int = TASK_RECORDS) -> DataFrame:
    """``records``, dealt evenly to tasks of about ``limit`` rows if there are more than that in all."""
    if total <= limit:
        return records
    return records.repartition(max(-(-total // limit), records.sparkSession.sparkContext.defaultParallelism))


def _with_inputs(rated: DataFrame) -> DataFrame:
    return score_records(rated).withColumn("udp", (F.col("protocol") == "udp").cast("double"))


def fit_detector(rated: DataFrame, trees: int = 100, depth: int = 6, seed: int = 1) -> PipelineModel:
    """Learn from records with their flow rates and ``is_ddos``; both classes must occur."""
    attacks, others = rated.agg(F.count_if("is_ddos"), F.count_if(~F.col("is_ddos"))).first()
    if not attacks or not others:
        raise ValueError(f"cannot learn to tell attacks apart from {attacks} attack and {others} legitimate records")
    total = attacks + others
    weight = F.when(F.col("is_ddos"), total / (2 * attacks)).otherwise(total / (2 * others))
    train = _with_inputs(rated).select(*INPUTS, F.col("is_ddos").cast("double").alias("label"), weight.alias("weight"))
    forest = RandomForestClassifier(
        labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed
    )
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"), forest]).fit(_spread(train, total))


def apply_detector(rated: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``probability`` of an attack, and ``predicted``: whether it is above one half."""
    judged = model.transform(_with_inputs(rated))
    judged = judged.select(*rated.columns, vector_to_array("probability")[1].alias("probability"))
    return judged.withColumn("predicted", F.col("probability") > 0.5)
