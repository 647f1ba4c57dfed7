"""Independent DuckDB SQL statements of what the span-only queries return.

Each constant is plain SQL over tables registered as views under their names
(``span_rows``, ``otlp_payloads``, ``token_events``). They restate the rules
without Spark, so tests can compare the Spark jobs with them row for row.
Queries that need the Avro or protobuf decoders have no SQL here; their tests
use hand-built rows and brute-force checks instead.
"""

from __future__ import annotations

from tracemill.config import ATTRIBUTE_KEYS, FILLED_ATTRIBUTES


def _attribute(key: str) -> str:
    hits = f"list_filter(attributes, lambda e: e.key = '{key}')"
    return (
        f"CASE WHEN coalesce(len({hits}), 0) = 0 THEN NULL "
        f"ELSE coalesce(({hits})[-1].value.string_value, '') END"
    )


def _not_blank(expr: str) -> str:
    return f"coalesce(NOT regexp_full_match({expr}, '[\\x09-\\x0D\\x1C-\\x1F\\p{{Z}}]*'), false)"


# Raw attribute values carry an ``a_`` prefix, since some filled columns reuse the name.
_RAW_COLUMNS = ",\n    ".join(f"{_attribute(k)} AS a_{c}" for k, c in ATTRIBUTE_KEYS)
_FILLED_COLUMNS = ",\n    ".join(
    f"coalesce(a_{raw}, '{default}') AS {out}" for out, raw, default in FILLED_ATTRIBUTES
)

# Span rows with raw attributes, filled attributes, operation name, hex IDs and times.
SPAN_FIELDS_SQL = f"""
WITH raw AS (
  SELECT *,
    {_RAW_COLUMNS}
  FROM span_rows
),
filled AS (
  SELECT *,
    {_FILLED_COLUMNS},
    CASE
      WHEN length(coalesce(name, '')) = 0 THEN 'unknownpkg.UnknownClass.unknownMethod'
      WHEN length(name) - length(replace(name, '.', '')) = 0 THEN 'unknownpkg.UnknownClass.' || name
      WHEN length(name) - length(replace(name, '.', '')) = 1 THEN 'unknownpkg.' || name
      ELSE name
    END AS name_fqn
  FROM raw
),
fields AS (
  SELECT *,
    CASE
      WHEN a_code_namespace IS NOT NULL AND a_code_function IS NOT NULL THEN a_code_namespace || '.' || a_code_function
      WHEN a_java_fqn IS NOT NULL THEN a_java_fqn
      ELSE name_fqn
    END AS operation_fqn,
    CASE WHEN octet_length(coalesce(trace_id, ''::BLOB)) >= 16 THEN lower(substr(hex(trace_id), 1, 32)) END AS trace_id_hex,
    CASE WHEN octet_length(coalesce(span_id, ''::BLOB)) >= 8 THEN lower(substr(hex(span_id), 1, 16)) END AS span_id_hex,
    CASE
      WHEN octet_length(coalesce(parent_span_id, ''::BLOB)) = 0 THEN ''
      WHEN octet_length(parent_span_id) >= 8 THEN lower(substr(hex(parent_span_id), 1, 16))
    END AS parent_span_id_hex,
    coalesce(start_ns, 0) // 1000000 AS start_ms,
    coalesce(end_ns, 0) // 1000000 AS end_ms
  FROM filled
)
"""

_PARTS = "string_split(operation_fqn, '.')"
_OPERATION_OK = (
    f"(len({_PARTS}) >= 3"
    f" AND {_not_blank(_PARTS + '[1]')}"
    f" AND {_not_blank(_PARTS + '[2]')}"
    f" AND {_not_blank(_PARTS + '[3]')})"
)
_K8S_OK = (
    "((CASE WHEN length(k8s_pod) > 0 THEN 1 ELSE 0 END + CASE WHEN length(k8s_namespace) > 0 THEN 1 ELSE 0 END"
    " + CASE WHEN length(k8s_node) > 0 THEN 1 ELSE 0 END + CASE WHEN length(k8s_deployment) > 0 THEN 1 ELSE 0 END)"
    " IN (0, 4))"
)

# Built-in rules without the token lookup, first failure wins.
_REASON_WITHOUT_LOOKUP = f"""CASE
      WHEN NOT coalesce(start_ns, 0) > 0 THEN 'start_time'
      WHEN NOT coalesce(end_ns, 0) > 0 THEN 'end_time'
      WHEN NOT {_not_blank('landscape_token')} THEN 'token_blank'
      WHEN NOT {_not_blank('secret')} THEN 'secret_blank'
      WHEN NOT {_not_blank('host_name')} THEN 'host_name'
      WHEN NOT {_not_blank('host_ip')} THEN 'host_ip'
      WHEN NOT {_not_blank('app_name')} THEN 'app_name'
      WHEN NOT {_not_blank('app_language')} THEN 'app_language'
      WHEN NOT {_OPERATION_OK} THEN 'operation_name'
      WHEN NOT {_K8S_OK} THEN 'k8s_partial'
      WHEN trace_id_hex IS NULL OR span_id_hex IS NULL OR parent_span_id_hex IS NULL THEN 'malformed_id'
    END"""

_SPAN_ROW_COLUMNS = (
    "partition, \"offset\", arrival_ts, trace_id, span_id, parent_span_id, name, start_ns, end_ns, attributes"
)

EXTRACT_ATTRIBUTES_SQL = (
    SPAN_FIELDS_SQL
    + "SELECT partition, \"offset\", span_id, "
    + ", ".join(f"a_{c} AS {c}" for _, c in ATTRIBUTE_KEYS)
    + " FROM fields"
)

FILL_DEFAULTS_SQL = (
    SPAN_FIELDS_SQL
    + "SELECT partition, \"offset\", span_id, "
    + ", ".join(out for out, _, _ in FILLED_ATTRIBUTES)
    + " FROM fields"
)

QUALIFY_SPAN_NAMES_SQL = SPAN_FIELDS_SQL + 'SELECT partition, "offset", span_id, name, name_fqn FROM fields'

RESOLVE_OPERATIONS_SQL = SPAN_FIELDS_SQL + 'SELECT partition, "offset", span_id, operation_fqn FROM fields'

NORMALIZE_IDS_SQL = (
    SPAN_FIELDS_SQL
    + 'SELECT partition, "offset", span_id AS raw_span_id, trace_id_hex AS trace_id,'
    + " span_id_hex AS span_id, parent_span_id_hex AS parent_span_id FROM fields"
)

NORMALIZE_TIMES_SQL = (
    SPAN_FIELDS_SQL + 'SELECT partition, "offset", span_id, start_ns, end_ns, start_ms, end_ms FROM fields'
)

CANONICAL_SPANS_SQL = (
    SPAN_FIELDS_SQL
    + """SELECT landscape_token, git_commit_checksum, span_id_hex AS span_id,
  parent_span_id_hex AS parent_span_id, trace_id_hex AS trace_id, '' AS name, start_ms, end_ms,
  operation_fqn, host_name, host_ip, app_name, app_instance_id, app_language,
  k8s_pod, k8s_node, k8s_namespace, k8s_deployment
FROM fields"""
)

CHECK_TIMES_SQL = (
    SPAN_FIELDS_SQL
    + 'SELECT partition, "offset", span_id, coalesce(start_ns, 0) > 0 AS start_ok,'
    + " coalesce(end_ns, 0) > 0 AS end_ok FROM fields"
)

CHECK_CREDENTIALS_SQL = (
    SPAN_FIELDS_SQL
    + f'SELECT partition, "offset", span_id, {_not_blank("landscape_token")} AS token_ok,'
    + f" {_not_blank('secret')} AS secret_ok FROM fields"
)

CHECK_HOST_SQL = (
    SPAN_FIELDS_SQL
    + f'SELECT partition, "offset", span_id, {_not_blank("host_name")} AS host_name_ok,'
    + f" {_not_blank('host_ip')} AS host_ip_ok FROM fields"
)

CHECK_APPLICATION_SQL = (
    SPAN_FIELDS_SQL
    + f'SELECT partition, "offset", span_id, {_not_blank("app_name")} AS app_name_ok,'
    + f" {_not_blank('app_language')} AS app_language_ok FROM fields"
)

CHECK_OPERATION_SQL = SPAN_FIELDS_SQL + f'SELECT partition, "offset", span_id, {_OPERATION_OK} AS operation_ok FROM fields'

CHECK_K8S_SQL = SPAN_FIELDS_SQL + f'SELECT partition, "offset", span_id, {_K8S_OK} AS k8s_ok FROM fields'

VALID_SPANS_WITHOUT_LOOKUP_SQL = (
    SPAN_FIELDS_SQL + f"SELECT {_SPAN_ROW_COLUMNS} FROM fields WHERE ({_REASON_WITHOUT_LOOKUP}) IS NULL"
)

# Example caller rules: a start time, not staler than a day before arrival, a short name.
CUSTOM_RULES_SQL = f"""
SELECT {_SPAN_ROW_COLUMNS},
  CASE
    WHEN NOT coalesce(start_ns > 0, false) THEN 'no_start'
    WHEN NOT coalesce(start_ns >= epoch_us(arrival_ts) * 1000 - 86400000000000, false) THEN 'stale'
    WHEN NOT coalesce(length(name) <= 200, false) THEN 'long_name'
  END AS reject_reason
FROM span_rows
"""

REPEATED_SPANS_SQL = """
SELECT trace_id, span_id, parent_span_id, name, start_ns, end_ns, count(*) AS copies
FROM span_rows
GROUP BY trace_id, span_id, parent_span_id, name, start_ns, end_ns, attributes
HAVING count(*) > 1
"""

READ_PAYLOADS_SQL = 'SELECT key, value, topic, partition, "offset", "timestamp" FROM otlp_payloads'

READ_TOKEN_EVENTS_SQL = (
    'SELECT decode(key) AS key, value, topic, partition, "offset", "timestamp" FROM token_events'
)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "extract_attributes": EXTRACT_ATTRIBUTES_SQL,
        "fill_defaults": FILL_DEFAULTS_SQL,
        "qualify_span_names": QUALIFY_SPAN_NAMES_SQL,
        "resolve_operations": RESOLVE_OPERATIONS_SQL,
        "normalize_ids": NORMALIZE_IDS_SQL,
        "normalize_times": NORMALIZE_TIMES_SQL,
        "canonical_spans": CANONICAL_SPANS_SQL,
        "check_times": CHECK_TIMES_SQL,
        "check_credentials": CHECK_CREDENTIALS_SQL,
        "check_host": CHECK_HOST_SQL,
        "check_application": CHECK_APPLICATION_SQL,
        "check_operation": CHECK_OPERATION_SQL,
        "check_k8s": CHECK_K8S_SQL,
        "valid_spans_without_lookup": VALID_SPANS_WITHOUT_LOOKUP_SQL,
        "custom_rules": CUSTOM_RULES_SQL,
        "repeated_spans": REPEATED_SPANS_SQL,
        "read_payloads": READ_PAYLOADS_SQL,
        "read_token_events": READ_TOKEN_EVENTS_SQL,
        **registry_oracles(),
    }


# ---------------------------------------------------------------- token log in SQL

# Token-event body fields in order: (name, 'long' | 'string').
_TOKEN_BODY = (
    ("t_type", "long"),
    ("t_value", "string"),
    ("t_owner_id", "string"),
    ("t_secret", "string"),
    ("t_created", "long"),
    ("t_alias", "string"),
    ("t_cloned", "string"),
)
_TWO_64 = "18446744073709551616::HUGEINT"


def _token_decode_ctes() -> str:
    """CTEs reading framed Avro token events byte by byte; the last one is ``decoded``.

    Each stage reads one zigzag varint at ``p`` (1-based) into the bytes list
    ``b``; a missing terminator, an over-long varint, a negative or overlong
    string length makes the position null, so every later field is null too.
    """
    stages = [
        """token_raw AS (
  SELECT decode(key) AS key, partition, "offset", "timestamp" AS arrival_ts, value,
    hex(value) AS h, octet_length(value) AS n
  FROM token_events
),
s0 AS (
  SELECT *, list_transform(range(0, coalesce(n, 0)), lambda i: ('0x' || substr(h, 2 * i + 1, 2))::INTEGER) AS b,
    6 AS p0
  FROM token_raw
)"""
    ]
    prev = "s0"
    for i, (name, kind) in enumerate(_TOKEN_BODY):
        p = f"p{i}"
        end = f"e{i}"
        stage_end = f"""s{i}e AS (
  SELECT *, CASE WHEN {p} IS NOT NULL AND {p} <= n
    THEN list_position(list_transform(b[{p}:], lambda x: x < 128), true) END AS {end}
  FROM {prev}
)"""
        raw_u = f"u{i}"
        stage_u = f"""s{i}u AS (
  SELECT *, CASE WHEN {end} IS NOT NULL AND {end} <= 10 THEN
    list_sum(list_transform(range(0, {end}), lambda k: ((b[{p} + k] & 127)::HUGEINT << (7 * k)))) % {_TWO_64}
  END AS {raw_u}
  FROM s{i}e
)"""
        value = f"CASE WHEN {raw_u} % 2 = 0 THEN {raw_u} // 2 ELSE -({raw_u} // 2) - 1 END"
        if kind == "long":
            stage_v = f"""s{i}v AS (
  SELECT *, ({value})::BIGINT AS {name}, {p} + {end} AS p{i + 1}
  FROM s{i}u
)"""
        else:
            length = f"len{i}"
            stage_v = f"""s{i}l AS (
  SELECT *, ({value})::BIGINT AS {length} FROM s{i}u
),
s{i}v AS (
  SELECT *,
    CASE WHEN {length} >= 0 AND {p} + {end} + {length} - 1 <= n
      THEN decode(unhex(substr(h, 2 * ({p} + {end} - 1) + 1, 2 * {length}))) END AS {name},
    CASE WHEN {length} >= 0 AND {p} + {end} + {length} - 1 <= n
      THEN {p} + {end} + {length} END AS p{i + 1}
  FROM s{i}l
)"""
        stages += [stage_end, stage_u, stage_v]
        prev = f"s{i}v"
    stages.append(
        f"""ids AS (
  SELECT DISTINCT schema_id FROM schema_versions
  WHERE subject IN ('token-events-value', 'token-events-table-value')
),
classified AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN NULL
      WHEN n < 5 OR b[1] <> 0 THEN 'magic'
      WHEN (b[2] * 16777216::BIGINT + b[3] * 65536 + b[4] * 256 + b[5]) NOT IN (SELECT schema_id FROM ids) THEN 'schema_id'
      WHEN p{len(_TOKEN_BODY)} IS NULL OR t_type NOT BETWEEN 0 AND 4 THEN 'body'
    END AS error_kind
  FROM {prev}
),
decoded AS (
  SELECT key, partition, "offset", arrival_ts,
    CASE WHEN value IS NULL THEN NULL ELSE {{
      'type': ['CREATED', 'DELETED', 'ACCESS_GRANTED', 'ACCESS_REVOKED', 'CLONED'][t_type + 1],
      'token': {{'value': t_value, 'owner_id': t_owner_id, 'secret': t_secret, 'created': t_created, 'alias': t_alias}},
      'cloned_token': t_cloned}} END AS event
  FROM classified WHERE error_kind IS NULL
),
filtered AS (
  SELECT * FROM decoded WHERE event IS NULL OR event.type = 'CREATED'
)"""
    )
    return "WITH " + ",\n".join(stages) + "\n"


TOKEN_LOG_SQL = _token_decode_ctes()

# Latest filtered record per key; a tombstone removes the key.
_REGISTRY_CTE = """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, arrival_ts DESC, partition DESC) AS rn
  FROM filtered WHERE key IS NOT NULL{asof}
),
registry AS (
  SELECT key, event.type AS type, event.token.value AS value, event.token.owner_id AS owner_id,
    event.token.secret AS secret, event.token.created AS created, event.token.alias AS alias,
    event.cloned_token AS cloned_token, partition, "offset", arrival_ts
  FROM ranked WHERE rn = 1 AND event IS NOT NULL
)
"""

_REGISTRY_COLUMNS = 'key, type, value, owner_id, secret, created, alias, cloned_token, partition, "offset", arrival_ts'

DECODE_TOKEN_EVENTS_SQL = TOKEN_LOG_SQL + "SELECT * FROM decoded"

CORRUPT_TOKEN_EVENTS_SQL = (
    TOKEN_LOG_SQL
    + 'SELECT key, partition, "offset", arrival_ts, value, error_kind FROM classified WHERE error_kind IS NOT NULL'
)

FILTER_TOKEN_EVENTS_SQL = TOKEN_LOG_SQL + "SELECT * FROM filtered"

IGNORED_TOKEN_EVENTS_SQL = TOKEN_LOG_SQL + "SELECT * FROM decoded WHERE event IS NOT NULL AND event.type <> 'CREATED'"

TOKEN_REGISTRY_SQL = TOKEN_LOG_SQL + _REGISTRY_CTE.format(asof="") + f"SELECT {_REGISTRY_COLUMNS} FROM registry"

# The registry as of the default instant of the point-in-time jobs.
TOKEN_REGISTRY_ASOF_SQL = (
    TOKEN_LOG_SQL
    + _REGISTRY_CTE.format(asof=" AND arrival_ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00'")
    + f"SELECT {_REGISTRY_COLUMNS} FROM registry"
)

# Validity intervals: each CREATED record until the key's next filtered record.
TOKEN_VALIDITY_INTERVALS_SQL = (
    TOKEN_LOG_SQL
    + """,
records AS (
  SELECT DISTINCT ON (key, partition, "offset") * FROM filtered WHERE key IS NOT NULL
),
nexts AS (
  SELECT *, lead(arrival_ts) OVER (PARTITION BY key ORDER BY "offset", arrival_ts, partition) AS valid_to
  FROM records
)
SELECT key, event.token.value AS value, event.token.secret AS secret, arrival_ts AS valid_from, valid_to,
  "offset" AS opened_offset
FROM nexts WHERE event IS NOT NULL
"""
)


def _span_tail(select: str) -> str:
    """Span fields joined to the current registry, with the rule chain as ``reason``."""
    return (
        TOKEN_LOG_SQL
        + _REGISTRY_CTE.format(asof="")
        + ",\n"
        + SPAN_FIELDS_SQL.strip()[len("WITH "):]
        + f""",
checked AS (
  SELECT fields.*, r_key IS NOT NULL AS authorized,
    CASE
      WHEN NOT coalesce(start_ns, 0) > 0 THEN 'start_time'
      WHEN NOT coalesce(end_ns, 0) > 0 THEN 'end_time'
      WHEN NOT {_not_blank('landscape_token')} THEN 'token_blank'
      WHEN NOT {_not_blank('secret')} THEN 'secret_blank'
      WHEN r_key IS NULL THEN 'unauthorized'
      ELSE {_REASON_WITHOUT_LOOKUP}
    END AS reject_reason
  FROM fields LEFT JOIN (SELECT key AS r_key, value AS r_value, secret AS r_secret FROM registry) r
    ON r_key = fields.landscape_token AND r_value = r_key AND r_secret = fields.secret
)
{select}"""
    )


_CANONICAL_SELECT = """landscape_token, git_commit_checksum, span_id_hex AS span_id,
  parent_span_id_hex AS parent_span_id, trace_id_hex AS trace_id, '' AS name, start_ms, end_ms,
  operation_fqn, host_name, host_ip, app_name, app_instance_id, app_language,
  k8s_pod, k8s_node, k8s_namespace, k8s_deployment"""

_COUNTS = """count(*) AS received, count(*) FILTER (WHERE reject_reason IS NULL) AS valid,
  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS invalid"""

_WINDOW_START = "to_timestamp((epoch_us(arrival_ts) // 20000000) * 20)"

CHECKED_SPANS_SQL = _span_tail(f"SELECT {_SPAN_ROW_COLUMNS}, reject_reason FROM checked")

VALID_SPANS_SQL = _span_tail(f"SELECT {_SPAN_ROW_COLUMNS} FROM checked WHERE reject_reason IS NULL")

REJECTED_SPANS_SQL = _span_tail(
    'SELECT partition, "offset", arrival_ts, trace_id, span_id, parent_span_id, name, start_ns, end_ns,'
    " landscape_token, reject_reason FROM checked WHERE reject_reason IS NOT NULL"
)

INGEST_SPAN_ROWS_SQL = _span_tail(f"SELECT {_CANONICAL_SELECT} FROM checked WHERE reject_reason IS NULL")

KEY_BY_TOKEN_SQL = _span_tail(
    f"SELECT landscape_token AS key, {_CANONICAL_SELECT} FROM checked WHERE reject_reason IS NULL"
)

CUSTOM_PROJECTION_SQL = _span_tail(
    "SELECT landscape_token, trace_id_hex AS trace_id, span_id_hex AS span_id, operation_fqn,"
    " end_ms - start_ms AS duration_ms FROM checked WHERE reject_reason IS NULL"
)

INGEST_COUNTS_SQL = _span_tail(f"SELECT {_COUNTS} FROM checked")

INGEST_COUNTS_BY_INTERVAL_SQL = _span_tail(
    f"SELECT {_WINDOW_START} AS window_start, {_COUNTS} FROM checked GROUP BY 1"
)

INGEST_COUNTS_BY_TOKEN_SQL = _span_tail(f"SELECT landscape_token, {_COUNTS} FROM checked GROUP BY 1")

INGEST_COUNTS_BY_TOKEN_INTERVAL_SQL = _span_tail(
    f"SELECT landscape_token, {_WINDOW_START} AS window_start, {_COUNTS} FROM checked GROUP BY 1, 2"
)

REJECT_COUNTS_BY_REASON_SQL = _span_tail(
    "SELECT reject_reason, count(*) AS spans FROM checked WHERE reject_reason IS NOT NULL GROUP BY 1"
)

AUTHORIZED_SPANS_SQL = _span_tail(
    f"SELECT {_SPAN_ROW_COLUMNS} FROM checked WHERE authorized AND {_not_blank('landscape_token')}"
    f" AND {_not_blank('secret')}"
)

_KNOWN = "landscape_token IN (SELECT key FROM registry WHERE value = key)"

KNOWN_TOKEN_SPANS_SQL = _span_tail(f"SELECT {_SPAN_ROW_COLUMNS} FROM checked WHERE {_KNOWN}")

UNKNOWN_TOKEN_SPANS_SQL = _span_tail(f"SELECT {_SPAN_ROW_COLUMNS} FROM checked WHERE NOT ({_KNOWN})")


_ACCEPTED = f"(SELECT DISTINCT {_CANONICAL_SELECT} FROM checked WHERE reject_reason IS NULL)"

TRACE_COMPLETENESS_SQL = _span_tail(f"""SELECT landscape_token, trace_id, count(*) AS spans,
  count(*) FILTER (WHERE parent_span_id = '') AS roots, count(*) FILTER (WHERE orphan) AS orphans,
  count(*) FILTER (WHERE orphan AND removed) AS rejected_parents, min(start_ms) AS start_ms, max(end_ms) AS end_ms
FROM (
  SELECT *, parent_span_id <> '' AND (landscape_token, trace_id, parent_span_id) NOT IN
      (SELECT (landscape_token, trace_id, span_id) FROM {_ACCEPTED}) AS orphan,
    (trace_id, parent_span_id) IN (SELECT (trace_id_hex, span_id_hex) FROM checked
      WHERE reject_reason IS NOT NULL AND trace_id_hex IS NOT NULL AND span_id_hex IS NOT NULL) AS removed
  FROM {_ACCEPTED}
) GROUP BY 1, 2""")

OPERATION_CALLS_SQL = _span_tail(f"""SELECT c.landscape_token, p.app_name AS caller_app, p.operation_fqn AS caller_operation,
  c.app_name AS callee_app, c.operation_fqn AS callee_operation, count(*) AS calls,
  CAST(sum(c.end_ms - c.start_ms) AS BIGINT) AS total_duration_ms
FROM {_ACCEPTED} c JOIN (SELECT DISTINCT landscape_token, trace_id, span_id, app_name, operation_fqn FROM {_ACCEPTED}) p
  ON p.landscape_token = c.landscape_token AND p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE c.parent_span_id <> '' GROUP BY 1, 2, 3, 4, 5""")

LANDSCAPE_STRUCTURE_SQL = _span_tail(f"""SELECT landscape_token, host_name, host_ip, app_name, app_instance_id, app_language,
  array_to_string(parts[:-3], '.') AS package_name, parts[-2] AS class_name, parts[-1] AS method_name,
  count(*) AS spans, min(start_ms) AS first_start_ms, max(start_ms) AS last_start_ms
FROM (SELECT *, string_split(operation_fqn, '.') AS parts FROM {_ACCEPTED}) GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9""")

TOKEN_CHURN_SQL = TOKEN_LOG_SQL + """,
records AS (
  SELECT DISTINCT ON (key, partition, "offset") * FROM filtered WHERE key IS NOT NULL
),
steps AS (
  SELECT *, lag(event IS NOT NULL) OVER w AS was_created, lag(event.token.secret) OVER w AS old_secret
  FROM records WINDOW w AS (PARTITION BY key ORDER BY "offset", arrival_ts, partition)
)
SELECT key, count(*) FILTER (WHERE event IS NOT NULL) AS creations,
  count(*) FILTER (WHERE event IS NOT NULL AND was_created AND old_secret IS DISTINCT FROM event.token.secret) AS rotations,
  count(*) FILTER (WHERE event IS NULL) AS tombstones, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM steps GROUP BY key"""


def registry_oracles() -> dict[str, str]:
    """Query name -> DuckDB SQL for the queries that need the token registry."""
    return {
        "decode_token_events": DECODE_TOKEN_EVENTS_SQL,
        "corrupt_token_events": CORRUPT_TOKEN_EVENTS_SQL,
        "filter_token_events": FILTER_TOKEN_EVENTS_SQL,
        "write_token_changelog": FILTER_TOKEN_EVENTS_SQL,
        "ignored_token_events": IGNORED_TOKEN_EVENTS_SQL,
        "token_registry": TOKEN_REGISTRY_SQL,
        "stream_token_registry": TOKEN_REGISTRY_SQL,
        "merge_token_registry": TOKEN_REGISTRY_SQL,
        "token_registry_asof": TOKEN_REGISTRY_ASOF_SQL,
        "token_validity_intervals": TOKEN_VALIDITY_INTERVALS_SQL,
        "token_churn": TOKEN_CHURN_SQL,
        "trace_completeness": TRACE_COMPLETENESS_SQL,
        "operation_calls": OPERATION_CALLS_SQL,
        "landscape_structure": LANDSCAPE_STRUCTURE_SQL,
        "checked_spans": CHECKED_SPANS_SQL,
        "valid_spans": VALID_SPANS_SQL,
        "rejected_spans": REJECTED_SPANS_SQL,
        "ingest_span_rows": INGEST_SPAN_ROWS_SQL,
        "write_spans": INGEST_SPAN_ROWS_SQL,
        "key_by_token": KEY_BY_TOKEN_SQL,
        "custom_projection": CUSTOM_PROJECTION_SQL,
        "ingest_counts": INGEST_COUNTS_SQL,
        "ingest_counts_by_interval": INGEST_COUNTS_BY_INTERVAL_SQL,
        "stream_ingest_counts_by_interval": INGEST_COUNTS_BY_INTERVAL_SQL,
        "ingest_counts_by_token": INGEST_COUNTS_BY_TOKEN_SQL,
        "ingest_counts_by_token_interval": INGEST_COUNTS_BY_TOKEN_INTERVAL_SQL,
        "reject_counts_by_reason": REJECT_COUNTS_BY_REASON_SQL,
        "authorized_spans": AUTHORIZED_SPANS_SQL,
        "known_token_spans": KNOWN_TOKEN_SPANS_SQL,
        "unknown_token_spans": UNKNOWN_TOKEN_SPANS_SQL,
    }
