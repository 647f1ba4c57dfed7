"""Span validation: the individual checks and the ordered rule chain.

Each rejected span gets exactly one reason: the first rule it fails, in the
order of ``REJECT_REASONS``. A rule whose condition is null counts as failed.
The whole chain is one ``CASE WHEN`` projection over the span, so checking
adds no shuffle and stays in generated code apart from the join that supplies
``authorized``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.config import DEFAULT_BROADCAST_MAX_ROWS
from tracemill.functions.columns import first_failure, not_blank, operation_is_valid
from tracemill.operators.auth import AUTHORIZED, CredentialLookup, apply_lookup, prepare_lookup
from tracemill.operators.spans import span_fields
from tracemill.schemas import SPAN_ROW_COLUMNS

Rule = tuple[str, Column]


def time_checks() -> dict[str, Column]:
    """Start and end must each be positive; a null time reads as 0."""
    return {
        "start_ok": F.coalesce(F.col("start_ns"), F.lit(0)) > 0,
        "end_ok": F.coalesce(F.col("end_ns"), F.lit(0)) > 0,
    }


def credential_checks() -> dict[str, Column]:
    """Token and secret (after defaults) must be non-blank."""
    return {
        "token_ok": not_blank(F.col("landscape_token")),
        "secret_ok": not_blank(F.col("secret")),
    }


def host_checks() -> dict[str, Column]:
    """Host name and address must be non-blank; address syntax is not checked."""
    return {"host_name_ok": not_blank(F.col("host_name")), "host_ip_ok": not_blank(F.col("host_ip"))}


def application_checks() -> dict[str, Column]:
    """Application name and language must be non-blank."""
    return {
        "app_name_ok": not_blank(F.col("app_name")),
        "app_language_ok": not_blank(F.col("app_language")),
    }


def operation_check() -> dict[str, Column]:
    """The operation name needs three dot-separated parts, the first three non-blank."""
    return {"operation_ok": operation_is_valid(F.col("operation_fqn"))}


def k8s_check() -> dict[str, Column]:
    """The four Kubernetes values must be all empty or all non-empty (not blank)."""
    present = [
        F.when(F.length(F.col(c)) > 0, 1).otherwise(0)
        for c in ("k8s_pod", "k8s_namespace", "k8s_node", "k8s_deployment")
    ]
    count = present[0] + present[1] + present[2] + present[3]
    return {"k8s_ok": count.isin(0, 4)}


def id_check() -> dict[str, Column]:
    """No canonical ID may be null, which marks an ID shorter than its length."""
    return {
        "ids_ok": F.col("trace_id_hex").isNotNull()
        & F.col("span_id_hex").isNotNull()
        & F.col("parent_span_id_hex").isNotNull()
    }


def builtin_rules(authorized: Column | None) -> list[Rule]:
    """The built-in rules in priority order; ``authorized=None`` switches the lookup off."""
    t = time_checks()
    c = credential_checks()
    h = host_checks()
    a = application_checks()
    rules: list[Rule] = [
        ("start_time", t["start_ok"]),
        ("end_time", t["end_ok"]),
        ("token_blank", c["token_ok"]),
        ("secret_blank", c["secret_ok"]),
    ]
    if authorized is not None:
        rules.append(("unauthorized", authorized))
    rules += [
        ("host_name", h["host_name_ok"]),
        ("host_ip", h["host_ip_ok"]),
        ("app_name", a["app_name_ok"]),
        ("app_language", a["app_language_ok"]),
        ("operation_name", operation_check()["operation_ok"]),
        ("k8s_partial", k8s_check()["k8s_ok"]),
        ("malformed_id", id_check()["ids_ok"]),
    ]
    return rules


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reject_reason``: the first rule whose condition is false or null."""
    return df.withColumn("reject_reason", first_failure(rules))


def checked_fields(
    spans: DataFrame,
    registry: DataFrame | None = None,
    intervals: DataFrame | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    lookup: CredentialLookup | None = None,
) -> DataFrame:
    """``span_fields`` plus ``reject_reason``, computed once for every output.

    With ``registry`` the lookup is on; with ``intervals`` (validity intervals)
    each span is judged as of its arrival; with neither the lookup is off. A
    prepared ``lookup`` takes the place of both.
    """
    fields = span_fields(spans)
    if lookup is None:
        lookup = prepare_lookup(registry, intervals, broadcast_max_rows)
    if lookup is None:
        return apply_rules(fields, builtin_rules(None))
    return apply_rules(apply_lookup(fields, lookup), builtin_rules(F.col(AUTHORIZED)))


def checked_spans(
    spans: DataFrame,
    registry: DataFrame | None = None,
    intervals: DataFrame | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Every span row, unchanged, plus its ``reject_reason`` (null when valid)."""
    checked = checked_fields(spans, registry, intervals, broadcast_max_rows)
    return checked.select(*SPAN_ROW_COLUMNS, "reject_reason")


def valid_spans(checked: DataFrame) -> DataFrame:
    """Rows that pass every rule, span columns unchanged; late spans are never dropped."""
    return checked.where(F.col("reject_reason").isNull()).select(*SPAN_ROW_COLUMNS)


def rejected_spans(checked_fields_df: DataFrame) -> DataFrame:
    """Rejected rows with their reason and filled token, without secret or attributes."""
    return checked_fields_df.where(F.col("reject_reason").isNotNull()).select(
        "partition",
        "offset",
        "arrival_ts",
        "trace_id",
        "span_id",
        "parent_span_id",
        "name",
        "start_ns",
        "end_ns",
        "landscape_token",
        "reject_reason",
    )


def custom_rules(spans: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Validate with the caller's ordered ``(reason, condition)`` rules instead of the built-in ones.

    Conditions are columns over the span table; null counts as failure.
    """
    return apply_rules(spans, rules)
