"""DuckDB SQL stating independently the results of parsing raw capture and live lines."""

_INTEGER = "'[+-]?[0-9]+'"
_DIGITS = "'[0-9]+'"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _int(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, {_INTEGER}) THEN TRY_CAST({f} AS BIGINT) END"


def _dec(f: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({f}, {_DECIMAL}) AND coalesce(isfinite(TRY_CAST({f} AS DOUBLE)), false) "
        f"THEN TRY_CAST({f} AS DOUBLE) END"
    )


def _ts(x: str) -> str:
    # Epoch seconds to an instant: milliseconds = seconds * 1000, truncated toward zero.
    return (
        f"CASE WHEN {x} * 1000 BETWEEN -62135596800000 AND 253402300799999 "
        f"THEN epoch_ms(CAST(trunc({x} * 1000) AS BIGINT)) AT TIME ZONE 'UTC' END"
    )


_SPLIT = "string_split(rtrim(replace(value, '\"', ''), ';'), ';')"

CAPTURE_FIELDS_SQL = f"""
SELECT line_id, file_name, line_no, value, len(f) AS nf, f[3] AS protocol, f[4] AS src_addr, f[7] AS dst_addr,
       {_int('f[5]')} AS src_port, {_int('f[8]')} AS dst_port, {_int('f[9]')} AS packets, {_int('f[10]')} AS bytes,
       {_dec('f[1]')} AS stime, {_dec('f[13]')} AS ltime, {_dec('f[15]')} AS duration, {_dec('f[31]')} AS rate,
       coalesce(f[35] = '1', false) AS is_ddos
FROM (SELECT *, {_SPLIT} AS f FROM capture_lines)
"""

JUDGED_CAPTURE_LINES_SQL = f"""
SELECT *, {_ts('stime')} AS start_time, {_ts('ltime')} AS end_time,
       CASE WHEN nf < 35 THEN 'short'
            WHEN NOT coalesce(protocol IN ('tcp', 'udp'), false) THEN 'bad_protocol'
            WHEN src_port IS NULL OR dst_port IS NULL OR packets IS NULL OR bytes IS NULL THEN 'bad_integer'
            WHEN {_ts('stime')} IS NULL OR {_ts('ltime')} IS NULL OR duration IS NULL OR rate IS NULL
              THEN 'bad_decimal'
       END AS reason
FROM ({CAPTURE_FIELDS_SQL})
"""

INGEST_CAPTURE_RECORDS_SQL = f"""
SELECT line_id, start_time, protocol, src_addr, src_port, dst_addr, dst_port, packets, bytes,
       end_time, duration, rate, is_ddos
FROM ({JUDGED_CAPTURE_LINES_SQL}) WHERE reason IS NULL
"""

CAPTURE_QUALITY_REPORT_SQL = f"""
SELECT file_name, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(reason IS NULL) AS BIGINT) AS kept,
       CAST(count_if(reason = 'short') AS BIGINT) AS short,
       CAST(count_if(reason = 'bad_protocol') AS BIGINT) AS bad_protocol,
       CAST(count_if(reason = 'bad_integer') AS BIGINT) AS bad_integer,
       CAST(count_if(reason = 'bad_decimal') AS BIGINT) AS bad_decimal,
       CAST(count(*) - count(DISTINCT value) AS BIGINT) AS repeated
FROM ({JUDGED_CAPTURE_LINES_SQL}) GROUP BY file_name
"""

LIVE_FIELDS_SQL = f"""
SELECT line_id, arrival_time, value, len(f) AS nf, f[3] AS protocol, f[4] AS src_addr, f[7] AS dst_addr,
       {_int('f[5]')} AS src_port, {_int('f[8]')} AS dst_port, {_int('f[9]')} AS packets, {_int('f[10]')} AS bytes,
       {_dec('f[15]')} AS duration, {_dec('f[31]')} AS rate, {_dec('f[1]')} AS stime_s,
       CASE WHEN regexp_full_match(f[14], {_DIGITS}) THEN TRY_CAST(f[14] AS BIGINT) END AS seq
FROM (SELECT *, {_SPLIT} AS f FROM live_lines)
"""

JUDGED_LIVE_LINES_SQL = f"""
SELECT *, {_ts('stime_s')} AS stime,
       CASE WHEN nf < 31 THEN 'short'
            WHEN NOT coalesce(protocol IN ('tcp', 'udp'), false) THEN 'bad_protocol'
            WHEN src_port IS NULL OR dst_port IS NULL OR packets IS NULL OR bytes IS NULL THEN 'bad_integer'
            WHEN duration IS NULL OR rate IS NULL THEN 'bad_decimal'
       END AS reason
FROM ({LIVE_FIELDS_SQL})
"""

INGEST_LIVE_RECORDS_SQL = f"""
SELECT line_id, arrival_time, protocol, src_addr, src_port, dst_addr, dst_port, packets, bytes,
       duration, rate, stime, seq
FROM ({JUDGED_LIVE_LINES_SQL}) WHERE reason IS NULL
"""

LIVE_LINE_QUALITY_REPORT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count_if(reason IS NULL) AS BIGINT) AS kept,
       CAST(count_if(reason = 'short') AS BIGINT) AS short,
       CAST(count_if(reason = 'bad_protocol') AS BIGINT) AS bad_protocol,
       CAST(count_if(reason = 'bad_integer') AS BIGINT) AS bad_integer,
       CAST(count_if(reason = 'bad_decimal') AS BIGINT) AS bad_decimal,
       CAST(count_if(reason IS NULL AND stime IS NULL) AS BIGINT) AS untimed,
       CAST(count(*) - count(DISTINCT value) AS BIGINT) AS resent
FROM ({JUDGED_LIVE_LINES_SQL})
"""
