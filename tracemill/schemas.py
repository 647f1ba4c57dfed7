"""Explicit Spark schemas of every table the flow reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

ATTRIBUTE_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("bool_value", T.BooleanType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

ATTRIBUTE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", ATTRIBUTE_VALUE),
    ]
)

ATTRIBUTES = T.ArrayType(ATTRIBUTE)

# One span as it leaves the protobuf decoder.
SPAN = T.StructType(
    [
        T.StructField("trace_id", T.BinaryType()),
        T.StructField("span_id", T.BinaryType()),
        T.StructField("parent_span_id", T.BinaryType()),
        T.StructField("name", T.StringType()),
        T.StructField("start_ns", T.LongType()),
        T.StructField("end_ns", T.LongType()),
        T.StructField("attributes", ATTRIBUTES),
    ]
)

# The trace log as landed from the broker (Kafka source columns).
PAYLOAD_LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The token lifecycle log has the same envelope.
TOKEN_LOG = PAYLOAD_LOG

# Flattened spans, one row per span, with the log position of their record.
SPAN_ROWS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        *SPAN.fields,
    ]
)
SPAN_ROW_COLUMNS: tuple[str, ...] = tuple(f.name for f in SPAN_ROWS.fields)

# A decoded trace request: resource groups -> scope groups -> spans.
RESOURCE_SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField(
                "scope_spans",
                T.ArrayType(T.StructType([T.StructField("spans", T.ArrayType(SPAN))])),
            )
        ]
    )
)

REQUESTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("decode_error", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("resource_spans", RESOURCE_SPANS),
    ]
)

TOKEN = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("secret", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("alias", T.StringType()),
    ]
)

TOKEN_EVENT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("token", TOKEN),
        T.StructField("cloned_token", T.StringType()),
    ]
)

# Decoded token log; a null event is a tombstone.
TOKEN_EVENTS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("event", TOKEN_EVENT),
    ]
)
TOKEN_EVENT_COLUMNS: tuple[str, ...] = tuple(f.name for f in TOKEN_EVENTS.fields)

# The compacted registry: one row per live key.
REGISTRY = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("secret", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("alias", T.StringType()),
        T.StructField("cloned_token", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)
REGISTRY_COLUMNS: tuple[str, ...] = tuple(f.name for f in REGISTRY.fields)

SCHEMA_VERSIONS = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_type", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

# The canonical span record, in wire order: (column, wire field name, type).
CANONICAL_FIELDS: tuple[tuple[str, str, T.DataType], ...] = (
    ("landscape_token", "landscapeToken", T.StringType()),
    ("git_commit_checksum", "gitCommitChecksum", T.StringType()),
    ("span_id", "spanId", T.StringType()),
    ("parent_span_id", "parentSpanId", T.StringType()),
    ("trace_id", "traceId", T.StringType()),
    ("name", "name", T.StringType()),
    ("start_ms", "startTimeEpochMilli", T.LongType()),
    ("end_ms", "endTimeEpochMilli", T.LongType()),
    ("operation_fqn", "fullyQualifiedOperationName", T.StringType()),
    ("host_name", "hostname", T.StringType()),
    ("host_ip", "hostIpAddress", T.StringType()),
    ("app_name", "appName", T.StringType()),
    ("app_instance_id", "appInstanceId", T.StringType()),
    ("app_language", "appLanguage", T.StringType()),
    ("k8s_pod", "k8sPodName", T.StringType()),
    ("k8s_node", "k8sNodeName", T.StringType()),
    ("k8s_namespace", "k8sNamespace", T.StringType()),
    ("k8s_deployment", "k8sDeploymentName", T.StringType()),
)
CANONICAL_COLUMNS: tuple[str, ...] = tuple(c for c, _, _ in CANONICAL_FIELDS)
CANONICAL_SPAN = T.StructType([T.StructField(c, t) for c, _, t in CANONICAL_FIELDS])
