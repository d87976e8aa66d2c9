"""DuckDB SQL stating independently what the flow-record jobs return.

Each constant reads the tables as views named after them and returns the same columns
as the job of the same name; tests compare the two.
"""

VALID_FLOW_RECORDS_SQL = """
SELECT * FROM flow_records
WHERE protocol IN ('tcp', 'udp')
  AND start_time IS NOT NULL AND end_time IS NOT NULL
  AND src_port IS NOT NULL AND dst_port IS NOT NULL
  AND bytes IS NOT NULL AND rate IS NOT NULL
  AND coalesce(isfinite(duration), false) AND coalesce(isfinite(rate), false)
"""

_V = f"v AS ({VALID_FLOW_RECORDS_SQL})"

RECORD_COUNTS_SQL = f"""
WITH {_V}
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(is_ddos) AS BIGINT) AS n_ddos,
       CAST(count_if(NOT is_ddos) AS BIGINT) AS n_legit,
       CAST(count_if(is_ddos AND duration > 0) AS BIGINT) AS n_ddos_timed,
       CAST(count_if(NOT is_ddos AND duration > 0) AS BIGINT) AS n_legit_timed
FROM v
"""


def class_share_sql(source_cte: str) -> str:
    """Class shares over the records of CTE ``r`` defined by ``source_cte``."""
    return f"""
WITH {source_cte}, c AS (
  SELECT count(*) AS t,
         count_if(is_ddos) AS d, count_if(is_ddos AND duration > 0) AS dt,
         count_if(NOT is_ddos) AS l, count_if(NOT is_ddos AND duration > 0) AS lt
  FROM r)
SELECT 'DDoS' AS traffic_class, CAST(d AS BIGINT) AS n, CAST(dt AS BIGINT) AS n_timed,
       CASE WHEN t <> 0 THEN CAST(100 AS DOUBLE) * d / t END AS pct FROM c
UNION ALL
SELECT 'Legit', CAST(l AS BIGINT), CAST(lt AS BIGINT),
       CASE WHEN t <> 0 THEN CAST(100 AS DOUBLE) * l / t END FROM c
"""


DDOS_SHARE_REPORT_SQL = class_share_sql(f"r AS ({VALID_FLOW_RECORDS_SQL})")

ATTACK_PROTOCOL_SHARE_SQL = f"""
WITH {_V}, c AS (
  SELECT count(*) AS t, count_if(protocol = 'tcp') AS tcp, count_if(protocol = 'udp') AS udp
  FROM v WHERE is_ddos)
SELECT 'tcp' AS protocol, CAST(tcp AS BIGINT) AS n,
       CASE WHEN t <> 0 THEN CAST(100 AS DOUBLE) * tcp / t END AS pct FROM c
UNION ALL
SELECT 'udp', CAST(udp AS BIGINT), CASE WHEN t <> 0 THEN CAST(100 AS DOUBLE) * udp / t END FROM c
"""

_DESTINATION_BYTES = """
SELECT dst_addr,
       CAST(sum(bytes) AS DOUBLE) / 1024 AS total_kb,
       CAST(sum(CASE WHEN is_ddos THEN bytes END) AS DOUBLE) / 1024 AS ddos_kb
FROM v GROUP BY dst_addr
"""

DESTINATION_BYTES_SQL = f"WITH {_V} {_DESTINATION_BYTES}"

TOP_TARGETS_SQL = f"""
WITH {_V}, d AS ({_DESTINATION_BYTES})
SELECT CAST(row_number() OVER (ORDER BY ddos_kb DESC, dst_addr) AS BIGINT) AS rank, dst_addr, ddos_kb
FROM d WHERE ddos_kb IS NOT NULL
ORDER BY rank LIMIT 5
"""

TARGET_TRAFFIC_REPORT_SQL = f"""
WITH {_V}, d AS ({_DESTINATION_BYTES}),
top AS (SELECT dst_addr FROM d WHERE ddos_kb IS NOT NULL ORDER BY ddos_kb DESC, dst_addr LIMIT 5)
SELECT dst_addr, total_kb, ddos_kb FROM d WHERE dst_addr IN (SELECT dst_addr FROM top)
"""

ATTACK_TIME_SPAN_SQL = f"""
WITH {_V}
SELECT min(start_time) AS first_start, max(start_time) AS last_start FROM v WHERE is_ddos
"""

ATTACK_TIME_SPAN_BY_TARGET_SQL = f"""
WITH {_V}
SELECT dst_addr, CAST(count(*) AS BIGINT) AS n, min(start_time) AS first_start, max(start_time) AS last_start
FROM v WHERE is_ddos GROUP BY dst_addr
"""

TIMED_RECORDS_BY_CLASS_SQL = f"WITH {_V} SELECT * FROM v WHERE is_ddos AND duration > 0"

VALIDATE_FLOW_RECORDS_SQL = VALID_FLOW_RECORDS_SQL

MIXED_LABEL_FLOWS_SQL = f"""
WITH {_V}
SELECT src_addr, src_port, dst_addr, dst_port, protocol,
       CAST(count_if(is_ddos) AS BIGINT) AS n_ddos, CAST(count_if(NOT is_ddos) AS BIGINT) AS n_legit
FROM v GROUP BY src_addr, src_port, dst_addr, dst_port, protocol
HAVING count_if(is_ddos) > 0 AND count_if(NOT is_ddos) > 0
"""

_FLOW_ROLLUP = """
SELECT src_addr, src_port, dst_addr, dst_port, protocol,
       bool_or(is_ddos) AS is_ddos,
       CAST(sum(packets) AS BIGINT) AS packets, CAST(sum(bytes) AS BIGINT) AS bytes,
       sum(duration) AS duration,
       sum(packets) / sum(duration) AS flow_rate, sum(bytes) / sum(duration) AS flow_byte_rate
FROM v WHERE duration > 0
GROUP BY src_addr, src_port, dst_addr, dst_port, protocol
"""

FLOW_ROLLUP_SQL = f"WITH {_V} {_FLOW_ROLLUP}"

_FLOW_RATE_DISTRIBUTIONS = """
SELECT is_ddos, feature, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean, stddev_pop(value) AS stddev
FROM (SELECT is_ddos, 'flow_rate' AS feature, flow_rate AS value FROM f
      UNION ALL SELECT is_ddos, 'flow_byte_rate', flow_byte_rate FROM f)
GROUP BY is_ddos, feature
"""

FLOW_RATE_DISTRIBUTIONS_SQL = f"WITH {_V}, f AS ({_FLOW_ROLLUP}) {_FLOW_RATE_DISTRIBUTIONS}"


def density_sql(fits_cte: str, points: int = 101) -> str:
    """Density curve rows for the fits of CTE ``d`` defined by ``fits_cte``."""
    return f"""
WITH {fits_cte}, g AS (
  SELECT d.is_ddos, d.feature, d.mean, d.stddev, CAST(t.i AS BIGINT) AS i,
         t.i * (d.mean + 3 * d.stddev) / {points - 1} AS x
  FROM d, range(0, {points}) AS t(i) WHERE d.stddev > 0)
SELECT is_ddos, feature, i, x,
       exp(-0.5 * pow((x - mean) / stddev, 2)) / (stddev * sqrt(2 * pi())) AS density
FROM g
"""


FLOW_RATE_DENSITY_CURVES_SQL = density_sql(
    f"{_V}, f AS ({_FLOW_ROLLUP}), d AS ({_FLOW_RATE_DISTRIBUTIONS})"
)


def attach_flow_rates_sql(source: str) -> str:
    """Records of CTE ``source`` joined to their flow's rates (flows from timed records)."""
    return f"""
SELECT r.*, CASE WHEN r.duration > 0 THEN r.bytes / r.duration ELSE 0 END AS byte_rate,
       f.flow_rate, f.flow_byte_rate
FROM {source} r JOIN (
  SELECT src_addr, src_port, dst_addr, dst_port, protocol,
         sum(packets) / sum(duration) AS flow_rate, sum(bytes) / sum(duration) AS flow_byte_rate
  FROM {source} WHERE duration > 0
  GROUP BY src_addr, src_port, dst_addr, dst_port, protocol) f
ON r.src_addr IS NOT DISTINCT FROM f.src_addr AND r.src_port = f.src_port
   AND r.dst_addr = f.dst_addr AND r.dst_port = f.dst_port AND r.protocol = f.protocol
"""


ATTACH_FLOW_RATES_SQL = f"WITH {_V} {attach_flow_rates_sql('v')}"

UNSCORED_RECORDS_SQL = f"""
WITH {_V},
timed AS (SELECT DISTINCT src_addr, src_port, dst_addr, dst_port, protocol FROM v WHERE duration > 0),
u AS (SELECT v.is_ddos FROM v WHERE NOT EXISTS (
        SELECT 1 FROM timed t WHERE t.src_addr IS NOT DISTINCT FROM v.src_addr AND t.src_port = v.src_port
          AND t.dst_addr = v.dst_addr AND t.dst_port = v.dst_port AND t.protocol = v.protocol))
SELECT c.is_ddos, CAST(count(u.is_ddos) AS BIGINT) AS n
FROM (VALUES (true), (false)) AS c(is_ddos) LEFT JOIN u ON u.is_ddos = c.is_ddos
GROUP BY c.is_ddos
"""

_RECORD_FEATURES = """
SELECT record_id, is_ddos, 'packets' AS feature, CAST(packets AS DOUBLE) AS value FROM v
UNION ALL SELECT record_id, is_ddos, 'bytes', CAST(bytes AS DOUBLE) FROM v
UNION ALL SELECT record_id, is_ddos, 'rate', rate FROM v
UNION ALL SELECT record_id, is_ddos, 'byte_rate', bytes / duration FROM v WHERE duration > 0
"""

RECORD_FEATURES_SQL = f"WITH {_V} {_RECORD_FEATURES}"

_FIVE_NUMBER_SUMMARY = """
SELECT is_ddos, feature, CAST(max(n) AS BIGINT) AS n, min(value) AS min,
       max(CASE WHEN pos = n // 4 THEN value END) AS q1,
       max(CASE WHEN pos = n // 2 THEN value END) AS median,
       max(CASE WHEN pos = (3 * n) // 4 THEN value END) AS q3,
       max(value) AS max
FROM (SELECT is_ddos, feature, value,
             row_number() OVER (PARTITION BY is_ddos, feature ORDER BY value) - 1 AS pos,
             count(*) OVER (PARTITION BY is_ddos, feature) AS n
      FROM s)
GROUP BY is_ddos, feature
"""

FIVE_NUMBER_SUMMARY_SQL = f"WITH {_V}, s AS ({_RECORD_FEATURES}) {_FIVE_NUMBER_SUMMARY}"

_IQR_FENCES = """
SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""

IQR_FENCES_SQL = f"WITH {_V}, s AS ({_RECORD_FEATURES}), q AS ({_FIVE_NUMBER_SUMMARY}) {_IQR_FENCES}"

_TRIMMED = """
SELECT s.record_id, s.is_ddos, s.feature, s.value FROM s JOIN fences USING (is_ddos, feature)
WHERE s.value > fences.lower AND s.value < fences.upper
"""

TRIM_OUTLIERS_SQL = (
    f"WITH {_V}, s AS ({_RECORD_FEATURES}), q AS ({_FIVE_NUMBER_SUMMARY}), fences AS ({_IQR_FENCES}) {_TRIMMED}"
)

FIT_GAUSSIAN_SQL = f"""
WITH {_V}, s AS ({_RECORD_FEATURES})
SELECT is_ddos, feature, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean, stddev_pop(value) AS stddev
FROM s GROUP BY is_ddos, feature
"""

_PACKET_FEATURE_PROFILE = f"""
SELECT fences.is_ddos, fences.feature, CAST(coalesce(fit.n, 0) AS BIGINT) AS n, fit.mean, fit.stddev
FROM fences LEFT JOIN (
  SELECT is_ddos, feature, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS stddev
  FROM ({_TRIMMED}) GROUP BY is_ddos, feature) fit USING (is_ddos, feature)
"""


def feature_profile_ctes(source: str) -> str:
    """CTEs ``s``, ``q``, ``fences`` and ``p`` (trimmed fits) over the records of ``source``."""
    feats = _RECORD_FEATURES.replace("FROM v", f"FROM {source}")
    return (
        f"s AS ({feats}), q AS ({_FIVE_NUMBER_SUMMARY}), fences AS ({_IQR_FENCES}), "
        f"p AS ({_PACKET_FEATURE_PROFILE})"
    )


PACKET_FEATURE_PROFILE_SQL = f"WITH {_V}, {feature_profile_ctes('v')} SELECT * FROM p"

FEATURE_DENSITY_CURVES_SQL = density_sql(f"{_V}, {feature_profile_ctes('v')}, d AS (SELECT * FROM p)")

DUPLICATE_RECORDS_REPORT_SQL = """
WITH a AS (SELECT capture_file, count(*) AS rows FROM flow_records GROUP BY capture_file),
d AS (SELECT capture_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM flow_records) GROUP BY capture_file),
c AS (SELECT capture_file, count(*) AS copied_ids FROM (
        SELECT capture_file, record_id FROM flow_records GROUP BY capture_file, record_id HAVING count(*) > 1)
      GROUP BY capture_file)
SELECT a.capture_file, CAST(a.rows AS BIGINT) AS rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(a.rows - d.distinct_rows AS BIGINT) AS repeated, CAST(coalesce(c.copied_ids, 0) AS BIGINT) AS copied_ids
FROM a JOIN d USING (capture_file) LEFT JOIN c USING (capture_file)
"""

PACKET_FEATURE_REPORT_SQL = f"""
WITH {_V}, {feature_profile_ctes('v')}
SELECT fences.is_ddos, fences.feature, fences.n AS n_all, fences.min, fences.q1, fences.median, fences.q3,
       fences.max, fences.lower, fences.upper, p.n, p.mean, p.stddev
FROM fences JOIN p USING (is_ddos, feature)
"""

ATTACK_RATE_TIMELINE_SQL = f"""
WITH {_V}
SELECT dst_addr, time_bucket(INTERVAL '1 minute', start_time) AS minute, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(packets) AS BIGINT) AS packets, CAST(sum(bytes) AS DOUBLE) / 1024 AS kb
FROM v WHERE is_ddos GROUP BY dst_addr, time_bucket(INTERVAL '1 minute', start_time)
"""

TOP_ATTACK_SOURCES_SQL = f"""
WITH {_V}, a AS (SELECT * FROM v WHERE is_ddos),
s AS (SELECT src_addr, count(*) AS n, sum(bytes) AS b, count(DISTINCT dst_addr) AS targets FROM a GROUP BY src_addr)
SELECT CAST(row_number() OVER (ORDER BY b DESC, src_addr ASC NULLS FIRST) AS BIGINT) AS rank, src_addr,
       CAST(n AS BIGINT) AS n, CAST(b AS DOUBLE) / 1024 AS attack_kb,
       CASE WHEN (SELECT sum(bytes) FROM a) <> 0 THEN CAST(100 AS DOUBLE) * b / (SELECT sum(bytes) FROM a) END AS pct,
       CAST(targets AS BIGINT) AS targets
FROM s ORDER BY rank LIMIT 10
"""

FLOW_DURATION_PROFILE_SQL = f"""
WITH {_V},
f AS (SELECT bool_or(is_ddos) AS is_ddos, sum(duration) AS duration, CAST(count(*) AS DOUBLE) AS records
      FROM v WHERE duration > 0 GROUP BY src_addr, src_port, dst_addr, dst_port, protocol),
s AS (SELECT is_ddos, 'duration' AS feature, duration AS value FROM f
      UNION ALL SELECT is_ddos, 'records', records FROM f),
a AS (SELECT is_ddos, feature, list_sort(list(value)) AS x, count(*) AS n, avg(value) AS mean,
             stddev_pop(value) AS stddev FROM s GROUP BY is_ddos, feature)
SELECT is_ddos, feature, n, x[1] AS min, x[n // 4 + 1] AS q1, x[n // 2 + 1] AS median, x[3 * n // 4 + 1] AS q3,
       x[n] AS max, mean, stddev
FROM a
"""

ATTACK_EPISODES_SQL = f"""
WITH {_V},
g AS (SELECT *, lag(start_time) OVER (PARTITION BY dst_addr ORDER BY start_time) AS before FROM v WHERE is_ddos),
e AS (SELECT *, sum(CASE WHEN start_time - before <= INTERVAL 60 SECOND THEN 0 ELSE 1 END)
                OVER (PARTITION BY dst_addr ORDER BY start_time) AS episode FROM g)
SELECT dst_addr, CAST(episode AS BIGINT) AS episode, min(start_time) AS first_start, max(start_time) AS last_start,
       count(*) AS records, CAST(sum(packets) AS BIGINT) AS packets, sum(bytes) / CAST(1024 AS DOUBLE) AS kb,
       count(DISTINCT src_addr) AS sources
FROM e GROUP BY dst_addr, episode
"""

VALUES_AT_RANKS_SQL = f"""
WITH {_V}, s AS ({_RECORD_FEATURES})
SELECT is_ddos, feature, position, value
FROM (SELECT is_ddos, feature, value,
             row_number() OVER (PARTITION BY is_ddos, feature ORDER BY value) - 1 AS position FROM s)
WHERE position IN (0, 1, 10, 100, 1000, 10000, 100000)
"""

RECENT_TRAFFIC_FEATURES_SQL = f"""
WITH {_V}, r AS (SELECT DISTINCT ON (record_id) * FROM v),
d AS (SELECT a.record_id, count(*) AS n, sum(b.bytes) AS bytes, count(DISTINCT b.src_addr) AS sources
      FROM r a JOIN r b ON a.dst_addr = b.dst_addr AND b.start_time < a.start_time AND b.start_time >= a.start_time - INTERVAL 60 SECOND
      GROUP BY ALL),
s AS (SELECT a.record_id, count(*) AS n, count(DISTINCT b.dst_addr) AS targets
      FROM r a JOIN r b ON a.src_addr = b.src_addr AND b.start_time < a.start_time AND b.start_time >= a.start_time - INTERVAL 60 SECOND
      GROUP BY ALL)
SELECT r.record_id, r.is_ddos, coalesce(d.n, 0) AS dst_records, CAST(coalesce(d.bytes, 0) AS BIGINT) AS dst_bytes,
       coalesce(d.sources, 0) AS dst_sources, CASE WHEN r.src_addr IS NOT NULL THEN coalesce(s.n, 0) END AS src_records,
       CASE WHEN r.src_addr IS NOT NULL THEN coalesce(s.targets, 0) END AS src_targets
FROM r LEFT JOIN d USING (record_id) LEFT JOIN s USING (record_id)
"""
