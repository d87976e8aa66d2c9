"""The eleven-record hand fixture, parsed from raw capture lines, through every analysis."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from floodwatch.functions.density import density_curve
from floodwatch.operators import detect, flows, services, stats, traffic
from floodwatch.sources.capture import parse_capture_lines
from floodwatch.sources.ports import parse_port_lines
from tests.fixtures import HAND_SCORES, PORT_CATALOGUE, hand_capture, port_lines


@pytest.fixture(scope="module")
def records(spark):
    return parse_capture_lines(hand_capture(spark)).withColumnRenamed("line_id", "record_id")


@pytest.fixture(scope="module")
def catalogue(spark):
    return parse_port_lines(port_lines(spark, PORT_CATALOGUE))


def test_counts(records):
    row = traffic.record_counts(records).first()
    assert tuple(row) == (11, 6, 5, 4, 5)


def test_protocols(records):
    got = {r["protocol"]: r["n"] for r in traffic.protocol_share(records).collect()}
    assert got == {"tcp": 4, "udp": 2}


def test_top_services_tie_goes_to_greater_description(records, catalogue):
    ranked = services.rank_services(services.label_services(services.service_counts(records), catalogue))
    rows = [tuple(r) for r in services.top_services(ranked, 2).orderBy("rank").collect()]
    assert [(r[1], r[2], r[3]) for r in rows] == [("80 - tcp", "HTTP", 3), ("80 - udp", "HTTP", 1), ("other", "other", 1)]
    assert [round(r[4], 6) for r in rows] == [60.0, 20.0, 20.0]
    unknown = [tuple(r) for r in services.unknown_services(services.service_counts(records), catalogue).collect()]
    assert unknown == [(49999, "tcp", 1)]


def test_target_traffic(records):
    vols = traffic.destination_bytes(records)
    got = {r["dst_addr"]: (r["total_kb"] * 1024, r["ddos_kb"] * 1024) for r in traffic.target_traffic(vols, 5).collect()}
    n = "192.168.100."
    assert got == {n + "3": (901430, 900), n + "5": (480, 480), n + "6": (60, 60), n + "9": (40000, 40000)}


def test_flow_rate_profile(records):
    prof = {(r["is_ddos"], r["feature"]): r for r in flows.flow_rate_profile(flows.flow_rollup(records)).collect()}
    ddos, legit = prof[(True, "flow_rate")], prof[(False, "flow_rate")]
    assert (ddos["n"], round(ddos["mean"], 6), round(ddos["stddev"], 6)) == (3, 66.895556, 94.119057)
    assert (legit["n"], round(legit["mean"], 6), round(legit["stddev"], 6)) == (5, 32.86, 37.99261)
    ddos_b, legit_b = prof[(True, "flow_byte_rate")], prof[(False, "flow_byte_rate")]
    assert (round(ddos_b["mean"], 6), round(ddos_b["stddev"], 6)) == (6682.4, 9416.965954)
    assert (round(legit_b["mean"], 6), round(legit_b["stddev"], 6)) == (25905.3, 35081.470499)


def test_attack_time_span(records):
    row = traffic.attack_time_span(records).first()
    utc = dt.timezone.utc
    assert row["first_start"].replace(tzinfo=utc) == dt.datetime(2018, 6, 4, 7, 20, 0, 123000, tzinfo=utc)
    assert row["last_start"].replace(tzinfo=utc) == dt.datetime(2018, 6, 4, 7, 21, 10, tzinfo=utc)


def test_packet_quartiles_fences_and_trimmed_fit(records):
    feats = stats.record_features(records).filter(F.col("feature") == "packets")
    report = {r["is_ddos"]: r for r in stats.feature_profile_report(feats).collect()}
    d, lg = report[True], report[False]
    assert (d["min"], d["q1"], d["median"], d["q3"], d["max"]) == (1, 1, 6, 8, 400)
    assert (d["lower"], d["upper"]) == (-9.5, 18.5)
    assert (lg["min"], lg["q1"], lg["median"], lg["q3"], lg["max"]) == (2, 6, 50, 200, 1000)
    assert (lg["lower"], lg["upper"]) == (-285, 491)
    assert (d["n"], round(d["mean"], 6), round(d["stddev"], 6)) == (5, 4.2, 2.785678)
    assert (lg["n"], round(lg["mean"], 6), round(lg["stddev"], 6)) == (4, 64.5, 80.465831)


def test_scores_and_confusion(records):
    scored = detect.score_records(flows.attach_flow_rates(records))
    got = {r["record_id"]: r["score"] for r in scored.collect()}
    expected = {i + 2: s for i, s in enumerate(HAND_SCORES) if s is not None}  # line 1 is the header
    assert set(got) == set(expected)
    for k, s in expected.items():
        assert got[k] == pytest.approx(s, abs=1e-6)
    cm = detect.confusion_matrix(detect.flag_ddos(scored)).first()
    assert tuple(cm) == (4, 1, 1, 4)


def test_density_curve_grid(records):
    prof = flows.flow_rate_profile(flows.flow_rollup(records))
    curve = density_curve(prof, ["is_ddos", "feature"], points=11).filter("is_ddos AND feature = 'flow_rate'")
    rows = sorted(curve.collect(), key=lambda r: r["i"])
    assert [r["i"] for r in rows] == list(range(11))
    assert rows[-1]["x"] == pytest.approx(66.895556 + 3 * 94.119057, rel=1e-6)
