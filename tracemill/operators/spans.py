"""Span projections: attribute extraction, defaults, operation names, IDs and times.

All functions take a span table with the ``span_rows`` columns (or a superset)
and add columns; nothing here shuffles or leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.config import ATTRIBUTE_KEYS, FILLED_ATTRIBUTES, SPAN_ID_BYTES, TRACE_ID_BYTES
from tracemill.functions.columns import (
    attribute_lookup,
    hex_prefix,
    nanos_to_millis,
    operation_name,
    parent_hex,
    qualified_name,
)
from tracemill.schemas import CANONICAL_COLUMNS

RAW_ATTRIBUTE_COLUMNS: tuple[str, ...] = tuple(name for _, name in ATTRIBUTE_KEYS)
SECRET_KEY = next(key for key, name in ATTRIBUTE_KEYS if name == "landscape_token_secret")
FILLED_COLUMNS: tuple[str, ...] = tuple(out for out, _, _ in FILLED_ATTRIBUTES)


def extract_attributes(spans: DataFrame) -> DataFrame:
    """Add one nullable string column per read attribute key.

    The last entry with a key wins; a non-string value reads as ``''``; a
    column is null only when the key is absent. Only span-level attributes are
    consulted. The list is walked once for all fifteen keys.
    """
    # A generator keeps later filters from copying the lookup into each of their conditions.
    lookup = F.inline(F.array(attribute_lookup(F.col("attributes"), ATTRIBUTE_KEYS)))
    return spans.select(*spans.columns, lookup)


def fill_defaults(wide: DataFrame) -> DataFrame:
    """Fill absent attributes with their defaults; present values, even blank, are kept."""
    return wide.withColumns(
        {out: F.coalesce(F.col(raw), F.lit(default)) for out, raw, default in FILLED_ATTRIBUTES}
    )


def qualify_span_names(spans: DataFrame) -> DataFrame:
    """Add ``name_fqn``: the span name padded to ``package.Class.method``."""
    return spans.withColumn("name_fqn", qualified_name(F.col("name")))


def resolve_operations(wide: DataFrame) -> DataFrame:
    """Add ``operation_fqn`` from code attributes, ``java.fqn`` or the padded name.

    Needs the raw attribute columns of ``extract_attributes``.
    """
    return wide.withColumn(
        "operation_fqn",
        operation_name(
            F.col("code_namespace"),
            F.col("code_function"),
            F.col("java_fqn"),
            qualified_name(F.col("name")),
        ),
    )


def id_columns() -> dict[str, Column]:
    """Canonical hex IDs; null marks an ID shorter than its canonical length."""
    return {
        "trace_id_hex": hex_prefix(F.col("trace_id"), TRACE_ID_BYTES),
        "span_id_hex": hex_prefix(F.col("span_id"), SPAN_ID_BYTES),
        "parent_span_id_hex": parent_hex(F.col("parent_span_id"), SPAN_ID_BYTES),
    }


def normalize_ids(spans: DataFrame) -> DataFrame:
    """Add ``trace_id_hex``, ``span_id_hex`` and ``parent_span_id_hex``."""
    return spans.withColumns(id_columns())


def normalize_times(spans: DataFrame) -> DataFrame:
    """Add ``start_ms`` and ``end_ms``, truncated from nanoseconds; null reads as 0."""
    return spans.withColumns(
        {"start_ms": nanos_to_millis("start_ns"), "end_ms": nanos_to_millis("end_ns")}
    )


def span_fields(spans: DataFrame) -> DataFrame:
    """Everything validation and conversion need, computed once per span.

    Adds the raw attribute columns, the filled columns, ``operation_fqn``, the
    hex IDs and the millisecond times to the span table. Spans that already
    carry the raw attribute columns (from a decoder that read only those keys)
    skip the attribute lookup.
    """
    has_raw = set(RAW_ATTRIBUTE_COLUMNS) <= set(spans.columns)
    wide = spans if has_raw else extract_attributes(spans)
    return normalize_times(normalize_ids(resolve_operations(fill_defaults(wide))))


def canonical_columns() -> list[Column]:
    """The 18 canonical columns, in wire order, from a ``span_fields`` table."""
    renamed = {
        "trace_id": F.col("trace_id_hex"),
        "span_id": F.col("span_id_hex"),
        "parent_span_id": F.col("parent_span_id_hex"),
        "name": F.lit(""),
    }
    return [renamed.get(c, F.col(c)).alias(c) for c in CANONICAL_COLUMNS]


def canonical_spans(fields: DataFrame) -> DataFrame:
    """Assemble the canonical record from a ``span_fields`` table; the secret is dropped."""
    return fields.select(*canonical_columns())


def cluster_by_token(spans: DataFrame) -> DataFrame:
    """Group spans of one token into neighbouring partitions without a hot task.

    Range partitioning keeps each token's spans in a contiguous run of
    partitions. The further keys split a dominant token, even if its agents
    send one trace ID for all spans.
    """
    keys = ["landscape_token", "trace_id", "span_id", "start_ms"]
    return spans.repartitionByRange(*keys).sortWithinPartitions(*keys)


def key_by_token(spans: DataFrame) -> DataFrame:
    """Make the landscape token the record key of each canonical span.

    Rows are grouped by key (``cluster_by_token``), so a keyed sink gets one run
    per token and task.
    """
    return cluster_by_token(spans).select(F.col("landscape_token").alias("key"), *spans.columns)


def custom_projection(fields: DataFrame, convert: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Convert accepted spans with the caller's function in place of the canonical record.

    ``convert`` receives the ``span_fields`` table, which carries the raw and
    filled attributes, hex IDs and millisecond times, minus the secret.
    """
    safe = fields.drop("secret", "landscape_token_secret")
    if "attributes" in safe.columns:
        safe = safe.withColumn("attributes", F.filter("attributes", lambda a: ~a["key"].eqNullSafe(F.lit(SECRET_KEY))))
    return safe.transform(convert)
