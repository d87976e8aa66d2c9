"""The whole study of a capture in one run: from text files to every analysis in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.operators import detect, flows, services, stats, traffic
from floodwatch.plans.evaluation import scored
from floodwatch.session import materialize
from floodwatch.sources.capture import parse_capture_lines, scan_capture


def _measure(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType.typeName()
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    if kind == "timestamp":
        text = F.date_format(F.to_utc_timestamp(name, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSS")
    elif kind == "string":
        text = F.col(name)
    else:
        number = F.col(name).cast("double")
    return F.struct(F.lit(name).alias("measure"), number.alias("number"), text.alias("text"))


def as_measures(df: DataFrame, analysis: str, keys: list[str]) -> DataFrame:
    """A result in long form: one row ``(analysis, item, measure, number, text)`` per value.

    ``item`` joins the row's keys by a space; times become UTC text.
    """
    item = F.concat_ws(" ", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    values = F.array(*[_measure(df, c) for c in df.columns if c not in keys])
    return df.select(F.lit(analysis).alias("analysis"), item.alias("item"), F.inline(values))


def capture_study(spark: SparkSession, paths: list[str], catalogue: DataFrame) -> DataFrame:
    """All eight analyses of the capture files at ``paths``, as one table of measures.

    ``catalogue`` holds the parsed port catalogue. The text is parsed once; every analysis
    reads the written records.
    """
    records = materialize(parse_capture_lines(scan_capture(spark, paths)), "capture_records")
    ranked = services.rank_services(services.label_services(services.service_counts(records), catalogue))
    results = [
        ("ddos_share_report", ["traffic_class"], traffic.class_share(records)),
        ("attack_protocol_share", ["protocol"], traffic.protocol_share(records)),
        ("top_attacked_services", ["rank"], services.top_services(ranked)),
        ("target_traffic_report", ["dst_addr"], traffic.target_traffic(traffic.destination_bytes(records), 5)),
        ("flow_rate_distributions", stats.SERIES, flows.flow_rate_profile(flows.flow_rollup(records))),
        ("attack_time_span", [], traffic.attack_time_span(records)),
        ("packet_feature_profile", stats.SERIES, stats.feature_profile(stats.record_features(records, "line_id"))),
        ("detection_confusion_matrix", [], detect.confusion_matrix(detect.flag_ddos(scored(records)))),
    ]
    return reduce(DataFrame.unionByName, [as_measures(df, name, keys) for name, keys, df in results])
