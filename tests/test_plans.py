"""Plan shape: scans read only needed columns, batch plans run no Python, skew is salted."""

from __future__ import annotations

from floodwatch.operators import flows
from floodwatch.plans import catalogue, evaluation, records


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_have_no_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (evaluation.detection_confusion_matrix, records.packet_feature_profile, catalogue.top_attacked_services,
                evaluation.capture_confusion_matrix):
        p = plan_of(job(spark, d))
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_scan_is_pruned_and_aggregation_is_partial(spark, data_root):
    p = plan_of(records.record_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<start_time:timestamp,end_time:timestamp,protocol:string" in p
    assert "record_id" not in p and "ingested_at" not in p
    assert "partial_count" in p


def test_hot_flow_is_salted(spark, data_root):
    recs = records.valid_flow_records(spark, f"{data_root}/sf0.01")
    p = plan_of(flows.attach_flow_rates(recs))
    assert "xxhash64" in p and "BroadcastHashJoin" in p


def test_evaluation_scans_only_needed_columns(spark, data_root):
    p = plan_of(evaluation.detection_confusion_matrix(spark, f"{data_root}/sf0.001"))
    assert "is_ddos" in p and "capture_file" not in p and "ingested_at" not in p and "seq" not in p.split("ReadSchema")[1]


def test_hot_flow_without_timed_record_is_dropped_before_the_shuffle(spark):
    # Made-up records: half belong to one flow that never has a positive duration.
    rows = [(i, "a", 1, "b", 80, "tcp", 1, 10, 0.0 if i % 2 else 2.0, 0.5, True) for i in range(2000)]
    rows = [r if r[0] % 2 else (r[0], f"s{r[0] % 400}", *r[2:]) for r in rows]
    names = "record_id long, src_addr string, src_port long, dst_addr string, dst_port long, protocol string, "
    names += "packets long, bytes long, duration double, rate double, is_ddos boolean"
    out = flows.attach_flow_rates(spark.createDataFrame(rows, names))
    assert sorted(r["record_id"] for r in out.select("record_id").collect()) == list(range(0, 2000, 2))
    optimized = out._jdf.queryExecution().optimizedPlan().toString()
    assert "_usable" in optimized and "coalesce(_usable" in optimized
