"""Each case changes one field of an otherwise valid line; labelled and live parsers keep or drop it."""

from __future__ import annotations

import pytest

from floodwatch.sources.capture import capture_quality_report, parse_capture_lines
from floodwatch.sources.live import live_line_quality_report, parse_live_lines
from floodwatch.sources.ports import parse_port_lines
from tests.fixtures import HAND_ROWS, HEADER, capture_lines, fields_of, live_lines, port_lines, render

BASE = fields_of(HAND_ROWS[0], 1)


def changed(pos: int, value: str) -> str:
    f = list(BASE)
    f[pos] = value
    return render(f)


def cut(n: int) -> str:
    return render(BASE[:n])


# (description, line, kept by the labelled parser, kept by the live parser)
CASES = [
    ("header", HEADER, False, False),
    ("arp", changed(2, "arp"), False, False),
    ("icmp", changed(2, "icmp"), False, False),
    ("upper-case TCP", changed(2, "TCP"), False, False),
    ("empty sport", changed(4, ""), False, False),
    ("hex sport", changed(4, "0x0303"), False, False),
    ("decimal sport", changed(4, "80.0"), False, False),
    ("space-padded sport", changed(4, " 80"), False, False),
    ("negative sport", changed(4, "-1"), True, True),
    ("sport above 65535", changed(4, "70000"), True, True),
    ("sport beyond 64 bits", changed(4, "9223372036854775808"), False, False),
    ("empty saddr", changed(3, ""), True, True),
    ("x as stime", changed(0, "x"), False, True),
    ("x as ltime", changed(12, "x"), False, True),
    ("cut to 35 fields", cut(35), True, True),
    ("cut to 31 fields", cut(31), False, True),
    ("cut to 30 fields", cut(30), False, False),
    ("attack 2", changed(34, "2"), True, True),
    ("empty attack with category", changed(34, ""), True, True),
    ("attack and later empty", render(BASE[:34] + ["", "", ""]), False, True),
    ("empty line", "", False, False),
    ("two fields", '"a";"b"', False, False),
    ("NaN duration", changed(14, "NaN"), False, False),
    ("Infinity rate", changed(30, "Infinity"), False, False),
]


@pytest.mark.parametrize("desc,line,labelled,live", CASES, ids=[c[0] for c in CASES])
def test_line_verdicts(spark, desc, line, labelled, live):
    assert parse_capture_lines(capture_lines(spark, [line])).count() == int(labelled)
    assert parse_live_lines(live_lines(spark, [line])).count() == int(live)


def test_labels_and_times(spark):
    lines = [changed(34, "2"), changed(34, "1"), changed(34, "")]
    got = [r["is_ddos"] for r in parse_capture_lines(capture_lines(spark, lines)).orderBy("line_id").collect()]
    assert got == [False, True, False]
    live = parse_live_lines(live_lines(spark, [changed(0, "x"), changed(13, "-3")])).orderBy("line_id").collect()
    assert live[0]["stime"] is None and live[0]["seq"] == 1
    assert live[1]["stime"] is not None and live[1]["seq"] is None


def test_quality_reports_count_every_line_once(spark):
    lines = [c[1] for c in CASES] + [changed(34, "1")] * 3
    rep = capture_quality_report(capture_lines(spark, lines)).first()
    assert rep["lines"] == len(lines)
    assert rep["lines"] == rep["kept"] + rep["short"] + rep["bad_protocol"] + rep["bad_integer"] + rep["bad_decimal"]
    assert rep["kept"] == sum(c[2] for c in CASES) + 3
    assert rep["repeated"] == 2  # three copies of one line
    live = live_line_quality_report(live_lines(spark, lines)).first()
    assert live["lines"] == len(lines) and live["kept"] == sum(c[3] for c in CASES) + 3
    assert live["untimed"] == 1


def test_port_catalogue_rules(spark):
    lines = ["port,protocol,description", "", "6000-6063,TCP,X11", "80,TCP,", '25,"TCP","Mail, plain"', "53,Udp,DNS"]
    got = [tuple(r)[1:] for r in parse_port_lines(port_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [(25, "tcp", "Mail"), (53, "udp", "DNS")]


def test_times_beyond_the_timestamp_range_keep_their_line(spark):
    """Epoch milliseconds instead of seconds; a line feed after a port is no digit."""
    rows = [(1, "f", 1, changed(0, "1772431200123")), (2, "f", 2, changed(7, "80\n"))]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, value string")
    assert [(r["line_id"], r["start_time"]) for r in parse_capture_lines(lines).collect()] == [(1, None)]


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n"])
def test_line_ends_keep_the_fields_before_them(spark, end):
    """Separators before a line end are not trailing, so the attack field stays alone."""
    line = render(BASE[:34]) + ';"1";;' + end
    assert [r["is_ddos"] for r in parse_capture_lines(capture_lines(spark, [line])).collect()] == [True]
    assert parse_live_lines(live_lines(spark, [render(BASE[:30]) + ";" + end])).count() == 0
    assert [r["description"] for r in parse_port_lines(port_lines(spark, [f"25,tcp,Mail,,{end}"])).collect()] == ["Mail"]
