"""The learned detector, drift between series, the record store and the whole study, on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodwatch.operators import learned
from floodwatch.operators.drift import series_distance
from floodwatch.plans import evaluation, study
from floodwatch.schema import FLOW_RECORD_SCHEMA
from floodwatch.session import fresh_dir
from floodwatch.sources.ports import parse_port_lines
from floodwatch.sources.record_store import add_records, read_store
from floodwatch.streaming import live
from tests.fixtures import HAND_ROWS, HEADER, PORT_CATALOGUE, fields_of, live_lines, port_lines, render


def series(spark, **values):
    return spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs], "feature string, value double")


def test_distance_between_series(spark):
    left = series(spark, a=[1, 2, 3, 4], b=[5, 5, 7], c=[1, 2], d=[1])
    right = series(spark, a=[3, 4], b=[7, 5, 5], c=[3])
    got = {r["feature"]: r["distance"] for r in series_distance(left, right).collect()}
    assert got == {"a": 0.5, "b": 0.0, "c": 1.0, "d": None}
    swapped = {r["feature"]: r["distance"] for r in series_distance(right, left).collect()}
    assert swapped == got


def record(record_id, minute, protocol="tcp"):
    start = dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return (record_id, "f", 1, start, start, protocol, None, 1, "10.0.0.1", 80, 1, 60, 0.0, 0.0, True, start)


def test_store_keeps_each_record_once(spark):
    first = [record(1, 0), record(1, 0), record(2, 70), record(3, 5, "arp")]
    second = [record(2, 70), record(4, -30)]
    stores = []
    for batches in ([first, second], [second, first, first], [second[:1], first + second]):
        root = fresh_dir(spark, "store")
        for rows in batches:
            add_records(spark, spark.createDataFrame(rows, FLOW_RECORD_SCHEMA), root)
        stored = read_store(spark, root).select("record_id", F.date_format("start_hour", "HH:mm").alias("hour"))
        stores.append(sorted(map(tuple, stored.collect())))
    assert stores == [[(1, "10:00"), (2, "11:00"), (4, "09:00")]] * 3


def test_detector_needs_both_classes(spark):
    rated = spark.createDataFrame(
        [(1, 1, "tcp", "a", 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0, True)],
        "src_port long, dst_port long, protocol string, dst_addr string, packets long, bytes long, duration double, "
        "rate double, byte_rate double, flow_rate double, flow_byte_rate double, is_ddos boolean",
    )
    with pytest.raises(ValueError, match="0 legitimate"):
        learned.fit_detector(rated)


def test_large_training_sets_are_spread_over_more_tasks(spark):
    records = spark.range(0, 10_000, 1, 1)
    tasks = learned._spread(records, 10_000, limit=100).rdd.glom().map(len).collect()
    assert len(tasks) == 100 and sum(tasks) == 10_000 and max(tasks) <= 110
    assert learned._spread(records, 10_000).rdd.getNumPartitions() == 1


def ranking_quality(rows, score) -> float:
    """Chance that a random attack outranks a random legitimate record; ties count half."""
    attacks = [r[score] for r in rows if r["is_ddos"]]
    others = [r[score] for r in rows if not r["is_ddos"]]
    return sum((a > b) + (a == b) / 2 for a in attacks for b in others) / (len(attacks) * len(others))


def test_learned_detector_ranks_unseen_records_better_than_the_profile(spark, data_root):
    tables = f"{data_root}/sf0.001"
    judged = evaluation.learned_attack_detector(spark, tables).collect()
    test = evaluation.valid_flow_records(spark, tables).filter("record_id % 2 = 1")
    scored = evaluation.scored(test).dropDuplicates(["record_id"]).select("record_id", "is_ddos", "score").collect()
    assert sorted(r["record_id"] for r in judged) == sorted(r["record_id"] for r in scored)
    assert all(0 <= r["probability"] <= 1 and r["predicted"] == (r["probability"] > 0.5) for r in judged)
    assert ranking_quality(judged, "probability") >= ranking_quality(scored, "score")


def test_study_starts_from_text_files(spark):
    root = fresh_dir(spark, "study_text")
    for name, rows in (("a", HAND_ROWS[:6]), ("b", HAND_ROWS[6:])):
        lines = [HEADER, *(render(fields_of(r, i)) for i, r in enumerate(rows))]
        spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{root}/{name}")
    result = study.capture_study(spark, [f"{root}/a", f"{root}/b"], parse_port_lines(port_lines(spark, PORT_CATALOGUE)))
    got = {tuple(r[:3]): (r["number"], r["text"]) for r in result.collect()}
    assert got["ddos_share_report", "DDoS", "n"] == (6.0, None)
    assert got["attack_protocol_share", "udp", "n"] == (2.0, None)
    assert got["top_attacked_services", "1", "service"] == (None, "80 - tcp")
    assert got["attack_time_span", "", "first_start"] == (None, "2018-06-04 07:20:00.123")
    assert [got["detection_confusion_matrix", "", m][0] for m in ("tp", "fp", "fn", "tn")] == [4.0, 1.0, 1.0, 4.0]
    assert len({k[0] for k in got}) == 8


def test_late_lines_count_in_their_own_minute(spark):
    landing, sink, checkpoint = (fresh_dir(spark, p) for p in ("w_land", "w_sink", "w_ck"))
    # Rows 1-3 start at 07:20:00, :30 and :40, row 4 at 07:20:50, row 5 at 07:21:00.
    for batch, (rows, arrival) in enumerate([((0, 1, 4), "07:30"), ((3, 2), "09:10"), ((0,), "09:21"), ((1,), "07:20")]):
        lines = [render(fields_of(HAND_ROWS[i], i + 1, labelled=False)) for i in rows]
        landed = live_lines(spark, lines, dt.datetime.fromisoformat(f"2018-06-04T{arrival}:00+00:00"))
        landed.coalesce(1).write.parquet(f"{landing}/{batch:04d}")
    query = live.start_windowed_detection(
        live.read_live_files(spark, f"{landing}/*", 1), sink, checkpoint, trigger={"availableNow": True}
    )
    query.awaitTermination()
    rates = live.attack_rate_by_window(live.read_batches(spark, sink)).orderBy("window_start")
    got = [(f"{r['window_start']:%M}", *r[1:]) for r in rates.collect()]
    # Flow A (rows 1-3) and flow B (row 4) look like attacks; row 5 is a single untimed record.
    assert got[0] == ("20", 4, 2, 2, 100.0)
    assert got[1][:3] == ("21", 1, 1)
    assert len(got) == 2
