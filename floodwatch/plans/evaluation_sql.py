"""DuckDB SQL stating independently the results of scoring, flagging and evaluation jobs."""

from floodwatch.functions.scoring import DEFAULT_PROFILE, SCORED_FEATURES
from floodwatch.plans.catalogue_sql import EXPAND_PORT_CATALOGUE_SQL, PARSED_PORT_LINES_SQL, rank_services_sql
from floodwatch.plans.ingest_sql import INGEST_CAPTURE_RECORDS_SQL, INGEST_LIVE_RECORDS_SQL
from floodwatch.plans.records_sql import (
    VALID_FLOW_RECORDS_SQL,
    attach_flow_rates_sql,
    class_share_sql,
    feature_profile_ctes,
)


def fixed_score_sql() -> str:
    p = DEFAULT_PROFILE
    addrs = ", ".join(f"'{a}'" for a in p.addresses)
    terms = [f"(CASE WHEN dst_port = {p.port} THEN 1 ELSE 0 END)", f"(CASE WHEN dst_addr IN ({addrs}) THEN 1 ELSE 0 END)"]
    for name in SCORED_FEATURES:
        mean, sd = p.gaussians[name]
        terms.append(f"(1 - least(abs({name} - {mean!r}e0) / (3 * {sd!r}e0), 1))")
    return "(" + " + ".join(terms) + ") / 8"


SCORE_RECORDS_SQL = f"""
WITH v AS ({VALID_FLOW_RECORDS_SQL}), a AS ({attach_flow_rates_sql('v')})
SELECT record_id, is_ddos, {fixed_score_sql()} AS score FROM a
"""

FLAG_DDOS_SQL = f"SELECT *, score > 0.5 AS predicted FROM ({SCORE_RECORDS_SQL})"

_CELLS = """
CAST(count_if(is_ddos AND predicted) AS BIGINT) AS tp, CAST(count_if(NOT is_ddos AND predicted) AS BIGINT) AS fp,
CAST(count_if(is_ddos AND NOT predicted) AS BIGINT) AS fn, CAST(count_if(NOT is_ddos AND NOT predicted) AS BIGINT) AS tn
"""

DETECTION_CONFUSION_MATRIX_SQL = f"SELECT {_CELLS} FROM ({FLAG_DDOS_SQL})"

THRESHOLD_SWEEP_CONFUSION_SQL = f"""
WITH s AS ({SCORE_RECORDS_SQL})
SELECT CAST(0.5 AS DOUBLE) AS threshold, false AS inclusive, {_CELLS} FROM (SELECT *, score > 0.5 AS predicted FROM s)
UNION ALL
SELECT CAST(0.5 AS DOUBLE), true, {_CELLS} FROM (SELECT *, score >= 0.5 AS predicted FROM s)
UNION ALL
SELECT CAST(0.1 AS DOUBLE), true, {_CELLS} FROM (SELECT *, score >= 0.1 AS predicted FROM s)
"""

DETECTION_PRECISION_RECALL_SQL = f"""
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp <> 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn <> 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
       CASE WHEN tp + fp + fn + tn <> 0 THEN CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) END AS accuracy
FROM ({DETECTION_CONFUSION_MATRIX_SQL})
"""

CONFUSION_BY_TARGET_SQL = f"""
WITH v AS ({VALID_FLOW_RECORDS_SQL}), a AS ({attach_flow_rates_sql('v')})
SELECT dst_addr, {_CELLS} FROM (SELECT *, {fixed_score_sql()} > 0.5 AS predicted FROM a) GROUP BY dst_addr
"""


def fit_profile_ctes(source: str) -> str:
    """CTEs ending in ``prof(term, value, mean, stddev)`` fitted on the records of ``source``."""
    services = f"""
SELECT s.port, s.protocol, s.n, c.description
FROM (SELECT dst_port AS port, protocol, count(*) AS n FROM {source} WHERE is_ddos GROUP BY dst_port, protocol) s
JOIN ({PARSED_PORT_LINES_SQL}) c ON s.port = c.port AND s.protocol = c.protocol
"""
    flows = f"""
SELECT bool_or(is_ddos) AS is_ddos, sum(packets) / sum(duration) AS flow_rate, sum(bytes) / sum(duration) AS flow_byte_rate
FROM {source} WHERE duration > 0 GROUP BY src_addr, src_port, dst_addr, dst_port, protocol
"""
    return f"""
{feature_profile_ctes(source)},
ranked AS ({rank_services_sql(services)}),
vol AS (SELECT dst_addr, sum(CASE WHEN is_ddos THEN bytes END) AS ddos FROM {source} GROUP BY dst_addr),
fl AS ({flows}),
rates AS (SELECT 'flow_rate' AS term, avg(flow_rate) AS mean, stddev_pop(flow_rate) AS stddev FROM fl WHERE is_ddos
          HAVING count(*) > 0
          UNION ALL SELECT 'flow_byte_rate', avg(flow_byte_rate), stddev_pop(flow_byte_rate) FROM fl WHERE is_ddos
          HAVING count(*) > 0),
prof AS (
  SELECT 'dst_port' AS term, CAST(port AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev
  FROM ranked WHERE rank = 1
  UNION ALL
  SELECT * FROM (SELECT 'dst_addr', dst_addr, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM vol
                 WHERE ddos IS NOT NULL ORDER BY ddos DESC, dst_addr LIMIT 4)
  UNION ALL
  SELECT feature, CAST(NULL AS VARCHAR), mean, stddev FROM p WHERE is_ddos
  UNION ALL
  SELECT term, CAST(NULL AS VARCHAR), mean, stddev FROM rates)
"""


FIT_DETECTION_PROFILE_SQL = f"WITH v AS ({VALID_FLOW_RECORDS_SQL}), {fit_profile_ctes('v')} SELECT * FROM prof"


def _fitted_term(name: str) -> str:
    mu = f"(SELECT mean FROM prof WHERE term = '{name}')"
    sd = f"(SELECT stddev FROM prof WHERE term = '{name}')"
    return (
        f"(CASE WHEN {sd} = 0 THEN (CASE WHEN {name} = {mu} THEN 1 ELSE 0 END) "
        f"ELSE 1 - least(abs({name} - {mu}) / (3 * {sd}), 1) END)"
    )


def _fitted_score() -> str:
    terms = [
        "(CASE WHEN dst_port = (SELECT CAST(value AS BIGINT) FROM prof WHERE term = 'dst_port') THEN 1 ELSE 0 END)",
        "(CASE WHEN dst_addr IN (SELECT value FROM prof WHERE term = 'dst_addr') THEN 1 ELSE 0 END)",
    ]
    terms += [_fitted_term(n) for n in SCORED_FEATURES]
    return "(" + " + ".join(terms) + ") / 8"


FITTED_PROFILE_CONFUSION_SQL = f"""
WITH v AS ({VALID_FLOW_RECORDS_SQL}), {fit_profile_ctes('v')}, a AS ({attach_flow_rates_sql('v')})
SELECT {_CELLS} FROM (SELECT *, {_fitted_score()} > 0.5 AS predicted FROM a)
"""

PROFILE_HOLDOUT_EVALUATION_SQL = f"""
WITH v AS ({VALID_FLOW_RECORDS_SQL}),
train AS (SELECT * FROM v WHERE record_id % 2 = 0),
test AS (SELECT * FROM v WHERE record_id % 2 = 1),
{fit_profile_ctes('train')}, a AS ({attach_flow_rates_sql('test')})
SELECT {_CELLS} FROM (SELECT *, {_fitted_score()} > 0.5 AS predicted FROM a)
"""

_CAPTURE_ATTACHED = attach_flow_rates_sql("r")
CAPTURE_CONFUSION_MATRIX_SQL = f"""
WITH r AS ({INGEST_CAPTURE_RECORDS_SQL}), a AS ({_CAPTURE_ATTACHED})
SELECT {_CELLS} FROM (SELECT *, {fixed_score_sql()} > 0.5 AS predicted FROM a)
"""

CAPTURE_CLASS_SHARE_SQL = class_share_sql(f"r AS ({INGEST_CAPTURE_RECORDS_SQL})")

_SERIES = """
SELECT 'packets' AS feature, CAST(packets AS DOUBLE) AS value FROM {0} WHERE packets IS NOT NULL
UNION ALL SELECT 'bytes', bytes FROM {0}
UNION ALL SELECT 'rate', rate FROM {0}
UNION ALL SELECT 'byte_rate', bytes / duration FROM {0} WHERE duration > 0
"""

LIVE_TRAFFIC_DRIFT_SQL = f"""
WITH v AS ({VALID_FLOW_RECORDS_SQL}), p AS ({INGEST_LIVE_RECORDS_SQL}),
u AS (SELECT *, 1 AS l, 0 AS r FROM ({_SERIES.format('v')}) UNION ALL SELECT *, 0, 1 FROM ({_SERIES.format('p')})),
c AS (SELECT feature, sum(l) OVER upto AS l, sum(r) OVER upto AS r,
             sum(l) OVER (PARTITION BY feature) AS nl, sum(r) OVER (PARTITION BY feature) AS nr
      FROM u WINDOW upto AS (PARTITION BY feature ORDER BY value RANGE UNBOUNDED PRECEDING))
SELECT feature, CAST(max(nl) AS BIGINT) AS n_labelled, CAST(max(nr) AS BIGINT) AS n_live,
       max(abs(l / nullif(nl, 0) - r / nullif(nr, 0))) AS distance
FROM c GROUP BY feature
"""

DETECTION_DELAY_SQL = f"""
WITH v AS ({VALID_FLOW_RECORDS_SQL}),
n AS (SELECT *, row_number() OVER (ORDER BY start_time, record_id) AS place FROM v),
t AS (SELECT *, sum(packets) OVER w AS tp, sum(bytes) OVER w AS tb, sum(duration) OVER w AS td FROM n
      WINDOW w AS (PARTITION BY src_addr, src_port, dst_addr, dst_port, protocol ORDER BY place)),
f AS (SELECT * EXCLUDE (duration), CASE WHEN duration > 0 THEN bytes / duration ELSE 0 END AS byte_rate,
             CASE WHEN td > 0 THEN tp / td ELSE 0 END AS flow_rate, CASE WHEN td > 0 THEN tb / td ELSE 0 END AS flow_byte_rate FROM t),
s AS (SELECT *, {fixed_score_sql()} > 0.5 AS flagged,
             min(place) FILTER (is_ddos) OVER (PARTITION BY src_addr, src_port, dst_addr, dst_port, protocol) AS first FROM f),
h AS (SELECT *, min(place) FILTER (flagged AND place >= first) OVER (PARTITION BY src_addr, src_port, dst_addr, dst_port, protocol) AS hit
      FROM s WHERE first IS NOT NULL)
SELECT src_addr, src_port, dst_addr, dst_port, protocol, min(start_time) FILTER (place = first) AS first_attack,
       min(start_time) FILTER (place = hit) AS detected_at,
       (epoch_us(min(start_time) FILTER (place = hit)) - epoch_us(min(start_time) FILTER (place = first))) / 1e6 AS delay,
       count(*) FILTER (is_ddos AND (hit IS NULL OR place < hit)) AS missed
FROM h GROUP BY ALL
"""

ATTACK_INCIDENT_REPORT_SQL = f"""
WITH v AS ({VALID_FLOW_RECORDS_SQL}),
p AS (SELECT record_id, bool_or(predicted) AS predicted FROM ({FLAG_DDOS_SQL}) GROUP BY record_id),
g AS (SELECT *, lag(start_time) OVER (PARTITION BY dst_addr ORDER BY start_time) AS before FROM v WHERE is_ddos),
e AS (SELECT g.*, coalesce(predicted, false) AS predicted,
             sum(CASE WHEN start_time - before <= INTERVAL 60 SECOND THEN 0 ELSE 1 END) OVER (PARTITION BY dst_addr ORDER BY start_time) AS episode
      FROM g LEFT JOIN p USING (record_id)),
service AS (SELECT DISTINCT ON (dst_addr, episode) dst_addr, episode, dst_port, protocol
            FROM (SELECT dst_addr, episode, dst_port, protocol, count(*) AS n FROM e GROUP BY ALL)
            ORDER BY dst_addr, episode, n DESC, dst_port, protocol),
source AS (SELECT DISTINCT ON (dst_addr, episode) dst_addr, episode, src_addr, sent
           FROM (SELECT dst_addr, episode, src_addr, sum(bytes) AS sent FROM e WHERE src_addr IS NOT NULL GROUP BY ALL)
           ORDER BY dst_addr, episode, sent DESC, src_addr),
total AS (SELECT dst_addr, episode, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS records,
                 sum(bytes) AS bytes, count_if(predicted) AS detected FROM e GROUP BY ALL)
SELECT dst_addr, CAST(episode AS BIGINT) AS episode, first_start, last_start, records, bytes / CAST(1024 AS DOUBLE) AS kb,
       dst_port || ' - ' || s.protocol AS service, description, src_addr AS top_source,
       CASE WHEN bytes <> 0 THEN 100.0 * CAST(sent AS DOUBLE) / bytes END AS top_source_pct, 100.0 * detected / records AS detected_pct
FROM total JOIN service s USING (dst_addr, episode) LEFT JOIN source USING (dst_addr, episode)
LEFT JOIN ({EXPAND_PORT_CATALOGUE_SQL}) c ON c.port = s.dst_port AND c.protocol = s.protocol
"""
