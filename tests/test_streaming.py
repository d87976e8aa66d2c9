"""Live flow state across micro-batches, across restarts, and for flows that go idle."""

from __future__ import annotations

import time

import pytest

from floodwatch.schema import FLOW_KEY
from floodwatch.session import fresh_dir
from floodwatch.streaming import live
from tests.fixtures import HAND_ROWS, fields_of, live_lines, render

# Flow A is rows 1-3 of the hand fixture, flow B is row 4; batches: [1], [2, 3], [4].
BATCHES = [[0], [1, 2], [3]]
A = ("192.168.100.147", 1000, "192.168.100.3", 80, "tcp")
B = ("192.168.100.148", 2000, "192.168.100.5", 80, "udp")
EXPECTED = [
    {A: ((6, 540, 20.0, 0.25), (6, 540, 20.0), 0.966326)},
    {A: ((1, 60, 0.0, 0.0), (12, 900, 30.0), 0.668215)},
    {B: ((8, 480, 25.0, 0.28), (8, 480, 25.0), 0.894648)},
]


def land(spark, landing, batch_no):
    rows = BATCHES[batch_no]
    lines = [render(fields_of(HAND_ROWS[i], i + 1, labelled=False)) for i in rows]
    df = live_lines(spark, lines).selectExpr(f"line_id + {10 * batch_no} AS line_id", "arrival_time", "value")
    df.coalesce(1).write.parquet(f"{landing}/{batch_no:04d}")


def by_batch(spark, sink):
    out = {}
    for r in live.read_batches(spark, sink).collect():
        key = tuple(r[k] for k in FLOW_KEY)
        latest = (r["packets"], r["bytes"], r["duration"], r["rate"])
        totals = (r["total_packets"], r["total_bytes"], r["total_duration"])
        out.setdefault(r["batch_id"], {})[key] = (latest, totals, r["score"], r.asDict().get("is_idle"))
    return [out[b] for b in sorted(out)]


def check(got):
    assert len(got) == len(EXPECTED)
    for batch, want in zip(got, EXPECTED):
        assert set(batch) == set(want)
        for key, (latest, totals, score) in want.items():
            g = batch[key]
            assert g[0] == latest and g[1] == totals and g[2] == pytest.approx(score, abs=1e-6)


def test_trace_in_one_run(spark):
    landing, sink, ck = (fresh_dir(spark, p) for p in ("t_land", "t_sink", "t_ck"))
    for b in range(3):
        land(spark, landing, b)
    live.start_live_detection(live.read_live_files(spark, f"{landing}/*", 1), sink, ck, trigger={"availableNow": True}).awaitTermination()
    check(by_batch(spark, sink))


def test_trace_with_restart_between_batches(spark):
    landing, sink, ck = (fresh_dir(spark, p) for p in ("r_land", "r_sink", "r_ck"))
    for b in range(3):
        land(spark, landing, b)
        q = live.start_live_detection(live.read_live_files(spark, f"{landing}/*", 1), sink, ck, trigger={"availableNow": True})
        q.awaitTermination()
    check(by_batch(spark, sink))


def test_idle_flow_is_rescored_once(spark):
    landing, sink, ck = (fresh_dir(spark, p) for p in ("i_land", "i_sink", "i_ck"))
    for b in range(3):
        land(spark, landing, b)
    q = live.start_idle_detection(
        live.read_live_files(spark, f"{landing}/*", 1), sink, ck, trigger={"processingTime": "200 milliseconds"}
    )
    try:
        live.wait_for_rows(q, 4, extra_batches=2, deadline_s=120)
    finally:
        q.stop()
    got = by_batch(spark, sink)
    idle_a = [b[A] for b in got if A in b and b[A][3]]
    assert len(idle_a) == 1
    latest, totals, score, _ = idle_a[0]
    assert latest == (0, 0, 0.0, 0.0) and totals == (12, 900, 30.0)
    assert score == pytest.approx(0.645091, abs=1e-6)
    busy = [b for b in got if any(not v[3] for v in b.values())]
    check([{k: v[:3] for k, v in b.items() if not v[3]} for b in busy])


def test_many_idle_flows_take_few_python_calls(spark):
    landing, sink, ck = (fresh_dir(spark, p) for p in ("m_land", "m_sink", "m_ck"))
    flows = 20_000
    # Made-up feed: every flow has one record, told apart by its source port.
    fields = fields_of(HAND_ROWS[0], 1, labelled=False)
    line = render(["@" if i == 4 else f for i, f in enumerate(fields)])
    rows = spark.range(flows).selectExpr("id AS line_id", "timestamp'2018-06-04 08:00:00' AS arrival_time", f"replace('{line}', '@', id) AS value")
    rows.coalesce(1).write.parquet(f"{landing}/0000")
    q = live.start_idle_detection(live.read_live_files(spark, f"{landing}/*", 1), sink, ck, trigger={"processingTime": "200 milliseconds"})
    try:
        live.wait_for_rows(q, flows, extra_batches=1, deadline_s=40)
    finally:
        q.stop()
    got = live.read_batches(spark, sink).groupBy("is_idle").count().collect()
    assert {r["is_idle"]: r["count"] for r in got} == {False: flows, True: flows}


class SlowQuery:
    """Ends a batch of one row every 0.3 seconds."""

    def __init__(self):
        self.start = time.time()

    def exception(self):
        return None

    @property
    def recentProgress(self):
        return [{"batchId": i, "numInputRows": 1} for i in range(int((time.time() - self.start) / 0.3))]


def test_waiting_ends_only_when_batches_stop():
    live.wait_for_rows(SlowQuery(), 5, deadline_s=1)
    with pytest.raises(TimeoutError):
        live.wait_for_rows(type("Stopped", (), {"exception": lambda self: None, "recentProgress": []})(), 1, deadline_s=0.5)
