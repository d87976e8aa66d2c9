"""DuckDB SQL stating independently the results of the port catalogue and attacked-service jobs."""

from floodwatch.plans.records_sql import VALID_FLOW_RECORDS_SQL

_INTEGER = "'[+-]?[0-9]+'"

PARSED_PORT_LINES_SQL = f"""
SELECT line_no, CAST(f[1] AS BIGINT) AS port, lower(f[2]) AS protocol, f[3] AS description
FROM (SELECT line_no, string_split(rtrim(replace(value, '"', ''), ','), ',') AS f FROM port_lines)
WHERE len(f) >= 3 AND regexp_full_match(f[1], {_INTEGER}) AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

INGEST_PORT_CATALOGUE_SQL = PARSED_PORT_LINES_SQL

PORT_CATALOGUE_DUPLICATES_SQL = f"""
SELECT port, protocol, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT description) AS BIGINT) AS descriptions
FROM ({PARSED_PORT_LINES_SQL}) GROUP BY port, protocol HAVING count(*) >= 2
"""

PORT_CATALOGUE_DEDUP_SQL = f"""
SELECT port, protocol, max(description) AS description FROM ({PARSED_PORT_LINES_SQL}) GROUP BY port, protocol
"""

_SERVICE_COUNTS = f"""
SELECT dst_port AS port, protocol, CAST(count(*) AS BIGINT) AS n
FROM ({VALID_FLOW_RECORDS_SQL}) WHERE is_ddos GROUP BY dst_port, protocol
"""

SERVICE_COUNTS_SQL = _SERVICE_COUNTS

_LABEL_SERVICES = f"""
SELECT s.port, s.protocol, s.n, c.description
FROM ({_SERVICE_COUNTS}) s JOIN ({PARSED_PORT_LINES_SQL}) c ON s.port = c.port AND s.protocol = c.protocol
"""

LABEL_SERVICES_SQL = _LABEL_SERVICES


def rank_services_sql(labelled: str) -> str:
    """Ranked services over a labelled-services subquery."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, description DESC, port, protocol) AS BIGINT) AS rank,
       port, protocol, description, n
FROM ({labelled})
"""


RANK_SERVICES_SQL = rank_services_sql(_LABEL_SERVICES)

TOP_ATTACKED_SERVICES_SQL = f"""
WITH r AS ({RANK_SERVICES_SQL}),
t AS (SELECT coalesce(sum(n), 0) AS total, coalesce(sum(CASE WHEN rank <= 2 THEN n END), 0) AS top,
             count_if(rank <= 2) AS k FROM r)
SELECT r.rank, CAST(r.port AS VARCHAR) || ' - ' || r.protocol AS service, r.description, r.n,
       CASE WHEN t.total <> 0 THEN CAST(100 AS DOUBLE) * r.n / t.total END AS pct
FROM r, t WHERE r.rank <= 2
UNION ALL
SELECT CAST(k + 1 AS BIGINT), 'other', 'other', CAST(total - top AS BIGINT),
       CASE WHEN total <> 0 THEN CAST(100 AS DOUBLE) * (total - top) / total END
FROM t
"""

UNKNOWN_ATTACK_SERVICES_SQL = f"""
SELECT s.port, s.protocol, s.n FROM ({_SERVICE_COUNTS}) s
WHERE NOT EXISTS (SELECT 1 FROM ({PARSED_PORT_LINES_SQL}) c WHERE c.port = s.port AND c.protocol = s.protocol)
"""

DEDUPLICATED_SERVICE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, description DESC, s.port, s.protocol) AS BIGINT) AS rank,
       s.port, s.protocol, description, n, CAST(100 AS DOUBLE) * n / sum(n) OVER () AS pct
FROM ({_SERVICE_COUNTS}) s JOIN ({PORT_CATALOGUE_DEDUP_SQL}) c ON s.port = c.port AND s.protocol = c.protocol
"""

EXPAND_PORT_CATALOGUE_SQL = f"""
WITH single AS ({PORT_CATALOGUE_DEDUP_SQL}),
spans AS (
  SELECT TRY_CAST(split_part(f[1], '-', 1) AS BIGINT) AS lo, TRY_CAST(split_part(f[1], '-', 2) AS BIGINT) AS hi,
         lower(f[2]) AS protocol, f[3] AS description
  FROM (SELECT string_split(rtrim(replace(value, '"', ''), ','), ',') AS f FROM port_lines)
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[0-9]+-[0-9]+')),
ranged AS (
  SELECT p.port, s.protocol, max(s.description) AS description
  FROM spans s JOIN (SELECT range AS port FROM range(65536)) p ON p.port BETWEEN s.lo AND s.hi
  WHERE s.hi <= 65535 GROUP BY ALL)
SELECT port, protocol, description, false AS from_range FROM single
UNION ALL
SELECT port, protocol, description, true FROM ranged r
WHERE NOT EXISTS (SELECT 1 FROM single s WHERE s.port = r.port AND s.protocol = r.protocol)
"""
