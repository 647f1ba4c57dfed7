"""Fixed values of the span model: attribute keys, defaults and rejection reasons."""

from __future__ import annotations

# Span attribute keys that the flow reads, paired with the column that holds the
# raw extracted value (the key with dots turned into underscores).
ATTRIBUTE_KEYS: tuple[tuple[str, str], ...] = (
    ("landscape.token.id", "landscape_token_id"),
    ("landscape.token.secret", "landscape_token_secret"),
    ("git_commit_checksum", "git_commit_checksum"),
    ("host", "host"),
    ("host_address", "host_address"),
    ("service.name", "service_name"),
    ("service.instance.id", "service_instance_id"),
    ("telemetry.sdk.language", "telemetry_sdk_language"),
    ("code.namespace", "code_namespace"),
    ("code.function", "code_function"),
    ("java.fqn", "java_fqn"),
    ("k8s.pod.name", "k8s_pod_name"),
    ("k8s.namespace.name", "k8s_namespace_name"),
    ("k8s.node.name", "k8s_node_name"),
    ("k8s.deployment.name", "k8s_deployment_name"),
)

# Canonical span columns filled from an attribute, with the value used when the
# attribute is absent: (output column, raw attribute column, default).
FILLED_ATTRIBUTES: tuple[tuple[str, str, str], ...] = (
    ("landscape_token", "landscape_token_id", "mytokenvalue"),
    ("secret", "landscape_token_secret", "mytokensecret"),
    ("git_commit_checksum", "git_commit_checksum", "UNKNOWN"),
    ("host_name", "host", "UNKNOWN-HOST"),
    ("host_ip", "host_address", "0.0.0.0"),
    ("app_name", "service_name", "UNKNOWN-APPLICATION"),
    ("app_instance_id", "service_instance_id", "0"),
    ("app_language", "telemetry_sdk_language", "UNKNOWN"),
    ("k8s_pod", "k8s_pod_name", ""),
    ("k8s_namespace", "k8s_namespace_name", ""),
    ("k8s_node", "k8s_node_name", ""),
    ("k8s_deployment", "k8s_deployment_name", ""),
)

# Parts used to pad a span name into package.Class.method form.
UNKNOWN_PACKAGE = "unknownpkg"
UNKNOWN_CLASS = "UnknownClass"
UNKNOWN_METHOD = "unknownMethod"

# Blank: empty, or only U+0009-U+000D, U+001C-U+001F and Unicode separators (Z).
BLANK_PATTERN = r"\A[\x09-\x0D\x1C-\x1F\p{Z}]*\z"

# Rejection reasons in the order the rules are applied.
REJECT_REASONS: tuple[str, ...] = (
    "start_time",
    "end_time",
    "token_blank",
    "secret_blank",
    "unauthorized",
    "host_name",
    "host_ip",
    "app_name",
    "app_language",
    "operation_name",
    "k8s_partial",
    "malformed_id",
)

# Byte lengths of the IDs in canonical form.
TRACE_ID_BYTES = 16
SPAN_ID_BYTES = 8

# Token event types, in enum ordinal order.
TOKEN_EVENT_TYPES: tuple[str, ...] = (
    "CREATED",
    "DELETED",
    "ACCESS_GRANTED",
    "ACCESS_REVOKED",
    "CLONED",
)

# Schema-registry subjects.
TOKEN_EVENT_SUBJECTS: tuple[str, ...] = ("token-events-value", "token-events-table-value")
TOKEN_CHANGELOG_SUBJECT = "token-events-table-value"
SPAN_SUBJECT = "spans-value"

# Default width of the ingest-counter interval, as the status report used it.
DEFAULT_COUNT_INTERVAL = "20 seconds"

# Largest registry, in rows, that is broadcast to every task. Larger registries
# use a shuffled join on the token, with adaptive skew handling.
DEFAULT_BROADCAST_MAX_ROWS = 500_000
# ... and at most this many bytes of values (strings and binaries plus a fixed
# allowance per row).
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024
