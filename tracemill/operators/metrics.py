"""Ingest counters and delivery statistics over checked spans.

Counters count spans, not records: a corrupt record adds to none of them.
All aggregates here are partial (map-side) aggregates, so a dominant tenant
or a busy interval costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.config import DEFAULT_COUNT_INTERVAL


def _counts() -> list[Column]:
    received = F.count(F.lit(1))
    invalid = F.count_if(F.col("reject_reason").isNotNull())
    return [
        received.alias("received"),
        (received - invalid).alias("valid"),
        invalid.alias("invalid"),
    ]


def ingest_counts(checked: DataFrame) -> DataFrame:
    """One row: received, valid and invalid spans; received = valid + invalid."""
    return checked.agg(*_counts())


def ingest_counts_by_interval(
    checked: DataFrame, every: str = DEFAULT_COUNT_INTERVAL, time_column: str = "arrival_ts"
) -> DataFrame:
    """Counts per epoch-aligned tumbling window of arrival time; empty windows give no row."""
    return (
        checked.groupBy(F.window(F.col(time_column), every).start.alias("window_start"))
        .agg(*_counts())
    )


def ingest_counts_by_token(checked_fields_df: DataFrame) -> DataFrame:
    """Counts per filled landscape token, compared exactly."""
    return checked_fields_df.groupBy("landscape_token").agg(*_counts())


def ingest_counts_by_token_interval(
    checked_fields_df: DataFrame, every: str = DEFAULT_COUNT_INTERVAL, time_column: str = "arrival_ts"
) -> DataFrame:
    """Counts per filled landscape token and arrival window: the per-tenant status report."""
    window_start = F.window(F.col(time_column), every).start.alias("window_start")
    return checked_fields_df.groupBy("landscape_token", window_start).agg(*_counts())


def dead_letter_counts(payload_letters: DataFrame, token_letters: DataFrame) -> DataFrame:
    """Dead-lettered records per source log and error kind."""
    tagged = payload_letters.select(F.lit("otlp_payloads").alias("source"), "error_kind").unionByName(
        token_letters.select(F.lit("token_events").alias("source"), "error_kind")
    )
    return tagged.groupBy("source", "error_kind").agg(F.count(F.lit(1)).alias("records"))


def reject_counts_by_reason(checked: DataFrame) -> DataFrame:
    """Rejected spans per reason; reasons that never occur give no row."""
    return (
        checked.where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("spans"))
    )


def payload_ingest_counts(checked_with_letters: DataFrame) -> DataFrame:
    """Span counters over decoded records plus the number of dead-lettered records.

    The input is ``spans_and_dead_letters`` after checking: span rows carry a
    null ``decode_error``, dead-letter rows a non-null one. A dead letter adds
    to no span counter.
    """
    dead = F.col("decode_error").isNotNull()
    received = F.count_if(~dead)
    invalid = F.count_if(~dead & F.col("reject_reason").isNotNull())
    return checked_with_letters.agg(
        received.alias("received"),
        (received - invalid).alias("valid"),
        invalid.alias("invalid"),
        F.count_if(dead).alias("dead_letters"),
    )


_SPAN_CONTENT = ("trace_id", "span_id", "parent_span_id", "name", "start_ns", "end_ns")


def repeated_spans(spans: DataFrame) -> DataFrame:
    """Span contents delivered more than once, with their number of copies.

    Two rows are the same span when the span fields and the whole attribute
    list (order included) are equal, nulls matching nulls. The list takes part
    as the SHA-256 of its JSON text, so one partial aggregate and one shuffle of
    small rows are enough.
    """
    attributes = F.sha2(F.to_json("attributes", {"ignoreNullFields": "false"}), 256)
    return (
        spans.groupBy(*_SPAN_CONTENT, attributes.alias("_attributes"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*_SPAN_CONTENT, "copies")
    )


def unauthorized_causes(explained: DataFrame) -> DataFrame:
    """Spans per sender and cause, with first and last arrival, from ``with_unauthorized_cause`` rows."""
    return explained.groupBy("landscape_token", "host_name", "app_name", "cause").agg(
        F.count(F.lit(1)).alias("spans"), F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival")
    )
