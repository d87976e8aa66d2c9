"""Detection jobs: scoring, flagging, confusion matrices and fitted-profile evaluation.

The evaluation pipeline is: valid records -> flows over timed records -> every record
joined to its flow's rates -> score -> flag -> confusion counts. It is one lazy plan
apart from the materialised per-flow table that the skew-safe join reads twice.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.functions.scoring import DEFAULT_PROFILE, AttackProfile
from floodwatch.operators import detect, flows, learned, stats, traffic
from floodwatch.operators.drift import series_distance
from floodwatch.operators.incidents import attack_incidents
from floodwatch.operators.profile import fit_profile, load_profile
from floodwatch.plans.catalogue import expand_port_catalogue, ingest_port_catalogue
from floodwatch.plans.records import valid_flow_records
from floodwatch.schema import FEATURES
from floodwatch.session import fresh_dir, materialize, read_table
from floodwatch.sources import flow_store
from floodwatch.sources.capture import parse_capture_lines
from floodwatch.sources.live import parse_live_lines

# Cut-offs compared by the sweep: the strict default 0.5, the inclusive 0.5, and a permissive inclusive 0.1.
STANDARD_CUTOFFS = [(0.5, False), (0.5, True), (0.1, True)]


def scored(
    records: DataFrame, profile: AttackProfile = DEFAULT_PROFILE, table: DataFrame | None = None
) -> DataFrame:
    """Records joined to flow rates (of ``table`` when given) and scored against ``profile``."""
    return detect.score_records(flows.attach_flow_rates(records, table=table), profile)


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(record_id, is_ddos, score)`` for every scorable valid record."""
    return scored(valid_flow_records(spark, data_dir)).select("record_id", "is_ddos", "score")


def flag_ddos(spark: SparkSession, data_dir: str, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    """``(record_id, is_ddos, score, predicted)`` with the default strict cut-off."""
    return detect.flag_ddos(score_records(spark, data_dir), threshold, inclusive)


def detection_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the fixed profile at the default cut-off."""
    return detect.confusion_matrix(flag_ddos(spark, data_dir))


def stored_flow_confusion(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """The default confusion matrix over records stored in buckets by flow.

    The tables ``<name>_records`` and ``<name>_flows`` (default: a new name) stay for further
    runs, which join them with :func:`floodwatch.sources.flow_store.stored_flow_rates` and shuffle no record.
    """
    name = name or f"flows_{uuid.uuid4().hex}"
    flow_store.store_by_flow(valid_flow_records(spark, data_dir), name)
    return detect.confusion_matrix(detect.flag_ddos(detect.score_records(flow_store.stored_flow_rates(spark, name))))


def threshold_sweep_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrices at each standard cut-off, from one pass over the scores."""
    return detect.threshold_sweep(score_records(spark, data_dir), STANDARD_CUTOFFS)


def detection_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts with precision, recall and accuracy."""
    return detect.precision_recall(detection_confusion_matrix(spark, data_dir))


def confusion_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per destination address."""
    rows = detect.flag_ddos(scored(valid_flow_records(spark, data_dir)))
    return detect.confusion_by(rows, ["dst_addr"])


def fit_detection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack profile rows fitted from the labelled records and the catalogue."""
    return fit_profile(valid_flow_records(spark, data_dir), ingest_port_catalogue(spark, data_dir))


def fitted_profile_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of a profile fitted on, and applied to, the labelled records."""
    records = valid_flow_records(spark, data_dir)
    table = materialize(flows.flow_table(records), "flow_table")
    profile = load_profile(fit_profile(records, ingest_port_catalogue(spark, data_dir), table=table))
    return detect.confusion_matrix(detect.flag_ddos(scored(records, profile, table), profile.threshold))


def _halves(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records to learn from (even ids) and to test on (odd ids)."""
    odd = F.pmod(F.col("record_id"), F.lit(2)) == 1
    return records.filter(~odd), records.filter(odd)


def profile_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on even record ids, evaluate on odd ones: flows, rates and scores of the test part."""
    train, test = _halves(valid_flow_records(spark, data_dir))
    profile = load_profile(fit_profile(train, ingest_port_catalogue(spark, data_dir)))
    return detect.confusion_matrix(detect.flag_ddos(scored(test, profile), profile.threshold))


def capture_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records parsed from every labelled capture line, repeats included."""
    return parse_capture_lines(read_table(spark, data_dir, "capture_lines"))


def capture_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation from raw capture text: parse, flows, rates, score, flag, count.

    The text is parsed once; flows and scores read the written records.
    """
    records = materialize(capture_records(spark, data_dir), "capture_records")
    return detect.confusion_matrix(detect.flag_ddos(scored(records)))


def capture_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and legitimate shares of all records parsed from the capture text."""
    return traffic.class_share(capture_records(spark, data_dir))


def learned_attack_detector(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Attack probabilities of unseen records from a classifier learned on the others.

    It learns from even record ids and judges odd ones, each part with its own flows. The
    model is saved at ``model_path`` (default: a new folder beside the checkpoints) and
    applied from there. Copies of a record give one row.
    """
    train, test = _halves(valid_flow_records(spark, data_dir))
    model_path = model_path or fresh_dir(spark, "attack_detector")
    learned.fit_detector(materialize(flows.attach_flow_rates(train), "rated_records")).save(model_path)
    judged = learned.apply_detector(flows.attach_flow_rates(test), PipelineModel.load(model_path))
    return judged.select("record_id", "is_ddos", "probability", "predicted").dropDuplicates(["record_id"])


def live_traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how far live traffic lies from the labelled traffic behind the profile.

    ``distance`` runs from 0 (same distribution) to 1 (no overlap); it is null when
    either side has no values. Every feature has a row.
    """
    live = parse_live_lines(read_table(spark, data_dir, "live_lines")).withColumn("is_ddos", F.lit(False))
    distances = series_distance(
        stats.record_features(valid_flow_records(spark, data_dir)), stats.record_features(live, "line_id")
    )
    features = spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"))
    return features.join(distances, "feature", "left").select(
        "feature",
        F.coalesce("n_left", F.lit(0)).cast("bigint").alias("n_labelled"),
        F.coalesce("n_right", F.lit(0)).cast("bigint").alias("n_live"),
        "distance",
    )


def attack_incident_report(spark: SparkSession, data_dir: str, gap: int = 60) -> DataFrame:
    """Every attack as an incident: target, times, service, main source and share detected."""
    records = valid_flow_records(spark, data_dir)
    return attack_incidents(records, scored(records), expand_port_catalogue(spark, data_dir), gap)
