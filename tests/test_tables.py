"""Sinks and table maintenance: samples, summary exports, incremental ingest, flow summary merge."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from floodwatch.operators import flows
from floodwatch.plans import flow_summary
from floodwatch.session import fresh_dir
from floodwatch.sources import export, incremental, sampling
from floodwatch.sources.capture import parse_capture_lines
from tests.fixtures import HAND_ROWS, capture_lines, fields_of, hand_capture, render


def many_lines(spark, n=4000, files=2):
    lines = [render(fields_of(HAND_ROWS[i % len(HAND_ROWS)], i)) for i in range(n)]
    rows = [(i + 1, f"flood_{i % files}.csv", i // files + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")


def test_sample_is_seeded_bernoulli_and_written_per_file(spark):
    lines = many_lines(spark)
    a = sampling.sample_lines(lines, 0.1, seed=7)
    b = sampling.sample_lines(lines.repartition(5), 0.1, seed=7)
    ids_a = sorted(r[0] for r in a.select("line_id").collect())
    assert ids_a == sorted(r[0] for r in b.select("line_id").collect())
    assert len(ids_a) == len(set(ids_a))
    for name, n in ((r["file_name"], r["c"]) for r in lines.groupBy("file_name").agg(F.count("*").alias("c")).collect()):
        kept = a.filter(F.col("file_name") == name).count()
        assert abs(kept - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    path = fresh_dir(spark, "sample_test")
    sampling.write_sample(a, path, single_file=True)
    back = spark.read.text(path)
    assert back.count() == len(ids_a)
    per_folder = back.select(F.input_file_name().alias("f")).distinct().collect()
    assert len(per_folder) == 2


def test_export_round_trip_keeps_header_and_quoting(spark):
    df = spark.createDataFrame([("80 - tcp", 3, 60.0), ("other", 1, 20.0)], "service string, n long, pct double")
    path = fresh_dir(spark, "export_test")
    export.export_summary(df, path)
    text = "\n".join(r[0] for r in spark.read.text(path).collect())
    assert text.splitlines()[0] == "service n pct"
    assert '"80 - tcp" 3 60.0' in text
    back = export.read_summary(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == [("80 - tcp", "3", "60.0"), ("other", "1", "20.0")]


def test_incremental_ingest_is_exactly_once(spark):
    lines = many_lines(spark, 300, files=3)
    table, log = fresh_dir(spark, "inc_table"), fresh_dir(spark, "inc_log")
    files = ["flood_0.csv", "flood_1.csv", "flood_2.csv"]

    def ingest(delivered):
        return sorted(r["file_name"] for r in incremental.ingest_new_files(spark, delivered, table, log).collect())

    assert ingest(lines.filter(F.col("file_name") == files[2])) == [files[2]]
    # A run stopped between writing a file's records and logging it.
    incremental.write_file_partitions(lines.filter(F.col("file_name") == files[0]), table)
    assert incremental.read_records(spark, table, log).count() == 100
    assert ingest(lines) == files[:2]
    assert ingest(lines) == []
    got = incremental.read_records(spark, table, log)
    want = parse_capture_lines(lines)
    assert got.count() == want.count() == got.select("line_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_ingested_files_without_parsable_lines_read_as_empty(spark):
    table, log = fresh_dir(spark, "inc_table"), fresh_dir(spark, "inc_log")
    lines = spark.createDataFrame([(1, "bad.csv", 1, "x;y")], "line_id long, file_name string, line_no long, value string")
    assert incremental.ingest_new_files(spark, lines, table, log).count() == 1
    assert incremental.read_records(spark, table, log).count() == 0
    assert incremental.ingest_new_files(spark, lines, table, log).count() == 0


def test_flow_summary_merge_is_idempotent_and_matches_rollup(spark):
    recs = parse_capture_lines(hand_capture(spark)).withColumnRenamed("line_id", "record_id")
    recs = recs.withColumn("ingested_at", F.col("start_time")).withColumn("capture_file", F.lit("t"))
    recs = recs.withColumn("seq", F.col("record_id"))
    root = fresh_dir(spark, "summary_test")
    halves = [recs.filter(F.col("record_id") % 2 == k) for k in (0, 1)]
    assert flow_summary.merge_batch(spark, halves[0], "b0", root)
    assert not flow_summary.merge_batch(spark, halves[0], "b0", root)
    flow_summary.merge_batch(spark, halves[1], "b1", root, commit=False)
    assert flow_summary.merge_batch(spark, halves[1], "b1", root)
    got = flow_summary.read_summary(spark, root).drop("records")
    want = flows.flow_rollup(recs)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    assert flow_summary.read_summary(spark, root).agg(F.sum("records")).first()[0] == recs.filter("duration > 0").count()
    before = sorted(map(tuple, flow_summary.read_summary(spark, root).collect()))
    flow_summary.compact(spark, root)
    assert sorted(map(tuple, flow_summary.read_summary(spark, root).collect())) == before
    assert not flow_summary.merge_batch(spark, halves[0], "b0", root)  # merged batches stay known


def test_small_capture_lines_helper_round_trip(spark):
    assert parse_capture_lines(capture_lines(spark, [render(fields_of(HAND_ROWS[0], 1))])).count() == 1


def test_scan_capture_reads_several_text_files_as_one_dataset(spark):
    from floodwatch.sources.capture import scan_capture
    from tests.fixtures import HEADER

    root = fresh_dir(spark, "capture_text")
    kinds = {"tcp": HAND_ROWS[:3], "udp": HAND_ROWS[3:6], "http": HAND_ROWS[6:]}
    paths = []
    for kind, rows in kinds.items():
        lines = [HEADER] + [render(fields_of(r, i + 1)) for i, r in enumerate(rows)] + [render(fields_of(rows[0], 1))]
        path = f"{root}/DDoS_{kind}"
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
        paths.append(path)
    lines = scan_capture(spark, paths)
    assert lines.count() == len(HAND_ROWS) + 3 * 2
    assert lines.select("file_name").distinct().count() == 3
    parsed = parse_capture_lines(lines.withColumn("line_id", F.monotonically_increasing_id()), keep=["file_name"])
    assert parsed.count() == len(HAND_ROWS) + 3


def test_rejected_records_go_to_the_named_folder(spark, data_root):
    from floodwatch.plans import records

    path = fresh_dir(spark, "rejects")
    tables = f"{data_root}/odd"
    valid = records.validate_flow_records(spark, tables, path).count()
    rejected = spark.read.parquet(path)
    assert valid + rejected.count() == spark.read.parquet(f"{tables}/flow_records.parquet").count()
    assert rejected.filter("reason is null").count() == 0
