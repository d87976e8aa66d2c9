"""Records stored by flow, and the removal of intermediate tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from floodwatch import session
from floodwatch.operators import flows
from floodwatch.plans.records import valid_flow_records
from floodwatch.sources.flow_store import store_by_flow, stored_flow_rates
from tests.test_plans import plan_of


def test_stored_flows_give_the_same_rates_without_a_shuffle(spark, data_root):
    records = valid_flow_records(spark, f"{data_root}/odd")
    store_by_flow(records, "odd_flows", buckets=6)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = stored_flow_rates(spark, "odd_flows")
        assert "SortMergeJoin" in plan_of(got) and "Exchange" not in plan_of(got)
        want = flows.attach_flow_rates(records).select(*got.columns)
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_hot_flow_is_stored_in_parts(spark):
    # Made-up records: half of them belong to one flow.
    rows = spark.range(4000).select(
        F.col("id").alias("record_id"), F.when(F.col("id") % 2 == 0, F.concat(F.lit("s"), "id")).alias("src_addr"), F.lit(1).alias("src_port"),
        F.lit("d").alias("dst_addr"), F.lit(80).alias("dst_port"), F.lit("tcp").alias("protocol"), F.lit(1).alias("packets"),
        F.lit(60).alias("bytes"), F.lit(2.0).alias("duration"), F.lit(True).alias("is_ddos"),
    )
    store_by_flow(rows, "hot_flows", buckets=8)
    parts = spark.table("hot_flows_records").filter("src_addr is null").groupBy("part").count().collect()
    assert len(parts) == 4 and max(r["count"] for r in parts) < 700
    assert stored_flow_rates(spark, "hot_flows").count() == 4000


def test_only_intermediates_are_removed(spark, monkeypatch):
    monkeypatch.setattr(session, "_intermediates", [])
    kept = session.fresh_dir(spark, "kept")
    session.materialize(spark.range(3), "removed").write.parquet(kept)
    made = list(session._intermediates)
    assert session.remove_intermediates(spark) == 1 and session.remove_intermediates(spark) == 0
    assert session.path_exists(spark, kept) and not session.path_exists(spark, made[0])
