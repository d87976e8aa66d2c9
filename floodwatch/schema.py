"""Column names, raw field positions and Spark schemas shared across the package."""

from __future__ import annotations

from pyspark.sql import types as T

# A flow is directional: (src_addr, src_port) -> (dst_addr, dst_port) over one protocol.
FLOW_KEY = ["src_addr", "src_port", "dst_addr", "dst_port", "protocol"]

# A service is a destination port together with its transport protocol.
SERVICE_KEY = ["port", "protocol"]

# Transport protocols the analyses accept, compared case-sensitively.
TRANSPORT_PROTOCOLS = ("tcp", "udp")

# Zero-based positions of the fields used in a 37-field capture line.
STIME, PROTO, SADDR, SPORT, DADDR, DPORT, PKTS, BYTES = 0, 2, 3, 4, 6, 7, 8, 9
LTIME, SEQ, DUR, RATE, ATTACK = 12, 13, 14, 30, 34

# Minimum field counts after trailing empty fields are dropped.
LABELLED_MIN_FIELDS = 35
LIVE_MIN_FIELDS = 31
PORT_MIN_FIELDS = 3

FLOW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("capture_file", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("src_addr", T.StringType()),
        T.StructField("src_port", T.LongType()),
        T.StructField("dst_addr", T.StringType()),
        T.StructField("dst_port", T.LongType()),
        T.StructField("packets", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("is_ddos", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
FLOW_RECORD_COLUMNS = [f.name for f in FLOW_RECORD_SCHEMA.fields]

CAPTURE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

LIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

PORT_LINE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)

# Columns of a parsed labelled record, in output order.
RECORD_COLUMNS = [
    "line_id",
    "start_time",
    "protocol",
    "src_addr",
    "src_port",
    "dst_addr",
    "dst_port",
    "packets",
    "bytes",
    "end_time",
    "duration",
    "rate",
    "is_ddos",
]

# Columns of a parsed live record, in output order.
LIVE_RECORD_COLUMNS = [
    "line_id",
    "arrival_time",
    "protocol",
    "src_addr",
    "src_port",
    "dst_addr",
    "dst_port",
    "packets",
    "bytes",
    "duration",
    "rate",
    "stime",
    "seq",
]

# Names of the four per-record feature series.
FEATURES = ("packets", "bytes", "rate", "byte_rate")
FLOW_FEATURES = ("flow_rate", "flow_byte_rate")

# Known table schemas, so reads skip schema inference from file footers.
TABLE_SCHEMAS = {
    "flow_records": FLOW_RECORD_SCHEMA,
    "capture_lines": CAPTURE_LINE_SCHEMA,
    "live_lines": LIVE_LINE_SCHEMA,
    "port_lines": PORT_LINE_SCHEMA,
}
