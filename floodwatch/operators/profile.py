"""Fitting the attack profile from labelled data, and loading it for scoring.

The profile's port is the most attacked labelled service's port, its addresses the
four destinations receiving the most attack bytes, and its six Gaussians the attack
class's trimmed packet, byte, rate and byte-rate fits and untrimmed flow-rate fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodwatch.functions.scoring import SCORED_FEATURES, AttackProfile
from floodwatch.operators import flows, services, stats, traffic
from floodwatch.session import materialize

PROFILE_COLUMNS = ["term", "value", "mean", "stddev"]


def fit_profile(
    records: DataFrame, catalogue: DataFrame, addresses: int = 4, table: DataFrame | None = None
) -> DataFrame:
    """Profile rows ``(term, value, mean, stddev)`` fitted on valid labelled records.

    Service counts, target volumes and flow rates all follow from the per-flow ``table``
    (see :func:`floodwatch.operators.flows.flow_table`), written once when not given; only
    the trimmed series read the attack records themselves.

    ``dst_port`` and ``dst_addr`` rows carry a value; the six feature rows carry a mean
    and deviation. The plan fails with a clear error when an attack series is empty.
    """
    spark = records.sparkSession
    none = F.lit(None).cast("double")
    table = materialize(flows.flow_table(records), "flow_table") if table is None else table
    attacked = table.filter(F.col("n_ddos") > 0)
    counts = attacked.groupBy(F.col("dst_port").alias("port"), "protocol").agg(
        F.sum("n_ddos").cast("bigint").alias("n")
    )
    volumes = attacked.groupBy("dst_addr").agg((F.sum("ddos_bytes") / F.lit(1024.0)).alias("ddos_kb"))
    ranked = services.rank_services(services.label_services(counts, catalogue))
    port = ranked.filter(F.col("rank") == 1).select(
        F.lit("dst_port").alias("term"), F.col("port").cast("string").alias("value"), none.alias("mean"), none.alias("stddev")
    )
    addrs = traffic.top_targets(volumes, addresses).select(
        F.lit("dst_addr").alias("term"), F.col("dst_addr").alias("value"), none.alias("mean"), none.alias("stddev")
    )
    feats = stats.feature_profile(stats.record_features(traffic.filter_class(records, True)))
    rates = flows.flow_rate_profile(table.filter(F.col("n_ddos_timed") > 0).withColumn("is_ddos", F.lit(True)))
    fitted = feats.select("feature", "mean", "stddev").unionByName(rates.select("feature", "mean", "stddev"))
    expected = spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in SCORED_FEATURES])).alias("term"))
    checked = expected.join(F.broadcast(fitted.withColumnRenamed("feature", "term")), "term", "left").select(
        "term",
        F.lit(None).cast("string").alias("value"),
        F.when(
            F.col("mean").isNull(),
            F.raise_error(F.concat(F.lit("attack series is empty, cannot fit term "), F.col("term"))),
        )
        .otherwise(F.col("mean"))
        .cast("double")
        .alias("mean"),
        F.col("stddev").cast("double").alias("stddev"),
    )
    return port.unionByName(addrs).unionByName(checked)


def load_profile(profile_rows: DataFrame, threshold: float = 0.5) -> AttackProfile:
    """Collect fitted profile rows (a dozen at most) into an :class:`AttackProfile`."""
    rows = profile_rows.collect()
    ports = [r["value"] for r in rows if r["term"] == "dst_port"]
    if not ports:
        raise ValueError("no labelled attacked service: cannot fit the profile's port")
    addresses = tuple(sorted(r["value"] for r in rows if r["term"] == "dst_addr"))
    gaussians = {r["term"]: (r["mean"], r["stddev"]) for r in rows if r["term"] in SCORED_FEATURES}
    return AttackProfile(port=int(ports[0]), addresses=addresses, gaussians=gaussians, threshold=threshold)


def save_profile(profile_rows: DataFrame, path: str) -> None:
    """Write fitted profile rows to a new folder ``path``, for jobs that run later."""
    profile_rows.write.parquet(path)


def read_profile(spark: SparkSession, path: str, threshold: float = 0.5) -> AttackProfile:
    """The profile saved at ``path``."""
    return load_profile(spark.read.parquet(path), threshold)
