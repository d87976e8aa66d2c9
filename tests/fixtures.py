"""Small hand-built inputs: capture lines rendered from a few records, and a port catalogue.

All addresses, ports and counts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from floodwatch.schema import CAPTURE_LINE_SCHEMA, LIVE_LINE_SCHEMA, PORT_LINE_SCHEMA

HEADER = ";".join(
    f'"{n}"'
    for n in (
        "stime flgs proto saddr sport dir daddr dport pkts bytes state srcid ltime seq dur mean stddev "
        "smac dmac sum min max soui doui sco dco spkts dpkts sbytes dbytes rate srate drate record attack "
        "category subcategory"
    ).split()
)

N = "192.168.100."
# (stime, proto, saddr, sport, daddr, dport, pkts, bytes, dur, rate, attack)
HAND_ROWS = [
    ("1528096800.123999", "tcp", N + "147", 1000, N + "3", 80, 6, 540, 20, 0.25, 1),
    ("1528096830", "tcp", N + "147", 1000, N + "3", 80, 5, 300, 10, 0.4, 1),
    ("1528096840", "tcp", N + "147", 1000, N + "3", 80, 1, 60, 0, 0, 1),
    ("1528096850", "udp", N + "148", 2000, N + "5", 80, 8, 480, 25, 0.28, 1),
    ("1528096860", "udp", N + "149", 3000, N + "6", 53, 1, 60, 0, 0, 1),
    ("1528096870", "tcp", N + "150", 4000, N + "9", 49999, 400, 40000, 2, 199.5, 1),
    ("1528096700", "tcp", "10.0.0.1", 5000, N + "3", 80, 6, 530, 20, 0.25, 0),
    ("1528096710", "tcp", "10.0.0.2", 5001, N + "3", 443, 1000, 900000, 10, 99.9, 0),
    ("1528096720", "udp", "10.0.0.3", 5002, "10.0.0.9", 53, 2, 200, 0.5, 2, 0),
    ("1528096730", "tcp", "10.0.0.4", 5003, "10.0.0.9", 22, 50, 8000, 5, 9.8, 0),
    ("1528096900", "tcp", "10.0.0.5", 5004, "10.0.0.9", 443, 200, 150000, 4, 49.75, 0),
]
HAND_SCORES = [0.945665, 0.882141, 0.682824, 0.894648, None, 0.0, 0.968263, 0.125, 0.14306, 0.0, 0.0]

# A catalogue leaving out 22/udp and port 49999.
PORT_CATALOGUE = [
    '80,"TCP","HTTP"',
    '80,"UDP","HTTP"',
    '443,"TCP","HTTPS"',
    '443,"UDP","HTTPS"',
    '53,"TCP","DNS"',
    '53,"UDP","DNS"',
    '22,"TCP","SSH"',
]


def fields_of(row, seq: int, labelled: bool = True) -> list[str]:
    stime, proto, saddr, sport, daddr, dport, pkts, nbytes, dur, rate, attack = row
    ltime = repr(float(stime) + float(dur))
    f = [""] * 37
    f[0], f[1], f[2], f[3], f[4], f[5] = stime, "e", proto, saddr, str(sport), "->"
    f[6], f[7], f[8], f[9], f[10], f[11] = daddr, str(dport), str(pkts), str(nbytes), "REQ", "1"
    f[12], f[13], f[14] = ltime, str(seq), str(dur)
    for i in range(15, 30):
        f[i] = "0"
    f[30], f[31], f[32], f[33] = str(rate), "0", "0", str(1000 + seq)
    if labelled:
        f[34], f[35], f[36] = str(attack), "DDoS" if attack else "Normal", "TCP" if attack else "Normal"
    return f


def render(fields: list[str]) -> str:
    return ";".join(f'"{v}"' for v in fields)


def capture_lines(spark, lines: list[str], file_name: str = "flood_test_000.csv"):
    rows = [(i + 1, file_name, i + 1, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, CAPTURE_LINE_SCHEMA)


def live_lines(spark, lines: list[str], start: dt.datetime | None = None):
    start = start or dt.datetime(2018, 6, 4, 8, 0, tzinfo=dt.timezone.utc)
    rows = [(i + 1, start + dt.timedelta(seconds=i), v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, LIVE_LINE_SCHEMA)


def port_lines(spark, lines: list[str]):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], PORT_LINE_SCHEMA)


def hand_capture(spark):
    lines = [HEADER] + [render(fields_of(r, i + 1)) for i, r in enumerate(HAND_ROWS)]
    return capture_lines(spark, lines)
