"""Jobs over the landed flow records: validation, traffic reports, flows and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.functions.density import density_curve
from floodwatch.operators import flows, hourly, incidents, stats, traffic, training
from floodwatch.operators.quantiles import values_at_ranks as values_at
from floodwatch.session import fresh_dir, read_table
from floodwatch.sources import records as rec


def valid_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows of ``flow_records`` (see :func:`floodwatch.sources.records.is_valid`)."""
    return rec.valid_records(read_table(spark, data_dir, "flow_records"))


def validate_flow_records(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Valid flow records; rejected rows are written aside with the rule they fail.

    They go to ``rejects_path``, by default a new folder beside the checkpoints.
    """
    raw = read_table(spark, data_dir, "flow_records")
    return rec.validate_flow_records(raw, rejects_path or fresh_dir(spark, "rejected_flow_records"))


def duplicate_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: rows, distinct rows, repeated rows, ids seen more than once."""
    return rec.duplicate_records_report(read_table(spark, data_dir, "flow_records"))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset size, size per class and per class among timed records."""
    return traffic.record_counts(valid_flow_records(spark, data_dir))


def ddos_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and legitimate shares of all valid records, with timed counts."""
    return traffic.class_share(valid_flow_records(spark, data_dir))


def attack_protocol_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack records per transport protocol and their share of attack records."""
    return traffic.protocol_share(valid_flow_records(spark, data_dir))


def destination_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilobytes per destination, all traffic and attack traffic."""
    return traffic.destination_bytes(valid_flow_records(spark, data_dir))


def top_targets(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k destinations receiving the most attack bytes."""
    return traffic.top_targets(traffic.destination_bytes(valid_flow_records(spark, data_dir)), k)


def target_traffic_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Total beside attack kilobytes for the k most attacked destinations."""
    return traffic.target_traffic(traffic.destination_bytes(valid_flow_records(spark, data_dir)), k)


def attack_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest start of any attack record."""
    return traffic.attack_time_span(valid_flow_records(spark, data_dir))


def attack_time_span_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack records and time span per destination."""
    return traffic.attack_time_span_by_target(valid_flow_records(spark, data_dir))


def timed_records_by_class(spark: SparkSession, data_dir: str, is_ddos: bool = True) -> DataFrame:
    """Valid records of one class with a positive duration."""
    return traffic.timed_records_by_class(valid_flow_records(spark, data_dir), is_ddos)


def mixed_label_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows carrying both attack and legitimate records."""
    return flows.mixed_label_flows(valid_flow_records(spark, data_dir))


def flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed records rolled up into flows with label, totals and flow rates."""
    return flows.flow_rollup(valid_flow_records(spark, data_dir))


def flow_rate_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of flow rates per class."""
    return flows.flow_rate_profile(flows.flow_rollup(valid_flow_records(spark, data_dir)))


def flow_rate_density_curves(spark: SparkSession, data_dir: str, points: int = 101) -> DataFrame:
    """Density curves of the flow-rate distributions, for charts."""
    return density_curve(flow_rate_distributions(spark, data_dir), stats.SERIES, points)


def attach_flow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose flow has a timed record, with their own and flow rates."""
    return flows.attach_flow_rates(valid_flow_records(spark, data_dir))


def unscored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, valid records whose flow has no timed record."""
    return flows.unscored_records(valid_flow_records(spark, data_dir))


def record_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four feature series per class in long format."""
    return stats.record_features(valid_flow_records(spark, data_dir))


def five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact min, quartiles and max of each feature series per class."""
    return stats.five_number_summary(record_features(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summaries with interquartile outlier fences."""
    return stats.iqr_fences(five_number_summary(spark, data_dir))


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows strictly inside their series' fences."""
    feats = record_features(spark, data_dir)
    return stats.trim_outliers(feats, stats.iqr_fences(stats.five_number_summary(feats)))


def fit_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each untrimmed series."""
    return stats.fit_gaussian(record_features(spark, data_dir))


def packet_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed fits of the four features for both classes."""
    return stats.feature_profile(record_features(spark, data_dir))


def packet_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution analysis in full: summary, fences and trimmed fit per series."""
    return stats.feature_profile_report(record_features(spark, data_dir))


def feature_density_curves(spark: SparkSession, data_dir: str, points: int = 101) -> DataFrame:
    """Density curves of the trimmed feature fits, for charts."""
    return density_curve(packet_feature_profile(spark, data_dir), stats.SERIES, points)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each feature series in one pass."""
    return stats.approx_feature_quartiles(record_features(spark, data_dir))


def attack_rate_timeline(spark: SparkSession, data_dir: str, minutes: int = 1) -> DataFrame:
    """Attack volume per destination per minute of start time."""
    return traffic.attack_rate_timeline(valid_flow_records(spark, data_dir), minutes)


def top_attack_sources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k sources sending the most attack bytes, with share and number of targets."""
    return traffic.top_attack_sources(valid_flow_records(spark, data_dir), k)


def flow_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of flow durations and of timed records per flow, for each class."""
    return flows.flow_duration_profile(valid_flow_records(spark, data_dir))


def attack_episodes(spark: SparkSession, data_dir: str, gap: int = 60) -> DataFrame:
    """Separate attack episodes per target, with their times, volume and sources."""
    return traffic.attack_episodes(valid_flow_records(spark, data_dir), gap)


def values_at_ranks(
    spark: SparkSession, data_dir: str, positions: tuple[int, ...] = (0, 1, 10, 100, 1000, 10000, 100000)
) -> DataFrame:
    """The values at chosen positions of each sorted feature series, for example deep in a tail."""
    features = stats.record_features(valid_flow_records(spark, data_dir))
    return values_at(features, "value", stats.SERIES, list(positions))


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long live detection takes to flag each attacked flow."""
    return incidents.detection_delay(valid_flow_records(spark, data_dir))


def recent_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic around every record's target and source in the minute before it."""
    return training.recent_traffic(valid_flow_records(spark, data_dir))


def balanced_training_sample(spark: SparkSession, data_dir: str, k: int = 1000, seed: int = 7) -> DataFrame:
    """Equally many attack and legitimate records, drawn at random."""
    return training.balanced_sample(valid_flow_records(spark, data_dir), k, seed)


def period_feature_profile(spark: SparkSession, data_dir: str, hours: int = 3) -> DataFrame:
    """Feature distributions of the last ``hours`` hours, for every hour, from stored hourly statistics.

    Records that landed within an hour of their start are added to the table first, late ones after them.
    """
    records = valid_flow_records(spark, data_dir)
    late = records["ingested_at"] > records["start_time"] + F.expr("INTERVAL 1 HOUR")
    table = fresh_dir(spark, "hourly_statistics")
    for part in (records.filter(~late), records.filter(late)):
        hourly.add_hourly_statistics(part, table)
    return hourly.period_profile(hourly.read_hourly_statistics(spark, table), hours)
