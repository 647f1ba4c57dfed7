"""Jobs over a folder of input tables, one per query the library answers.

Each job takes a session and the folder holding ``otlp_payloads``,
``span_rows``, ``token_events`` and ``schema_versions`` (one Parquet table
each), and returns a DataFrame. Jobs that exercise a sink or a stream write to
a fresh folder below the session's checkpoint folder and return what they read
back. The registry is built from the whole token log and stored once per job.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.config import SPAN_SUBJECT, TOKEN_CHANGELOG_SUBJECT
from tracemill.operators import commits, critical, metrics, structure, summaries
from tracemill.operators import spans as span_ops
from tracemill.operators import validation
from tracemill.operators.auth import (
    AUTHORIZED,
    authorized_spans as authorized_span_rows,
    known_token_spans as known_token_span_rows,
    prepare_lookup,
    unknown_token_spans as unknown_token_span_rows,
    with_authorization_asof,
    with_unauthorized_cause,
)
from tracemill.operators.common import snapshot
from tracemill.operators.encode import encode_spans as encode_span_records
from tracemill.operators.encode import encode_token_events as encode_token_records
from tracemill.operators.encode import latest_schema_id
from tracemill.operators.tokens import (
    filter_token_events as filter_token_rows,
    ignored_token_events as ignored_token_rows,
    merge_token_registry as merge_registry,
    token_churn as churn,
    token_registry as compact_registry,
    token_registry_asof as compact_registry_asof,
    token_validity_intervals as validity_intervals,
)
from tracemill.plans.flows import (
    IngestOutputs,
    accepted_canonical,
    accepted_with_arrival,
    arrival_days,
    early_spans,
    filtered_token_log,
    ingest_outputs,
    judged_once,
    merge_history_day,
    parse_instant,
    recover_early_spans as append_early_spans,
    write_ingest_outputs,
)
from tracemill.plans.tables import Tables
from tracemill.schemas import CANONICAL_COLUMNS, CANONICAL_SPAN, REGISTRY, SPAN_ROW_COLUMNS
from tracemill.session import work_path
from tracemill.sources import logs
from tracemill.sources.history import DEFAULT_BUCKETS, SpanHistory
from tracemill.sources.sinks import read_spans, read_token_changelog, write_spans as write_span_log
from tracemill.sources.sinks import write_token_changelog as write_changelog
from tracemill.streaming import deliveries
from tracemill.streaming import flows as streams
from tracemill.streaming.commits import read_committed

# Instant used by the point-in-time registry jobs unless another is given.
DEFAULT_REGISTRY_INSTANT = "2026-03-05T00:00:00Z"


def _registry(t: Tables) -> DataFrame:
    """The current registry; the joins store and size-check the part they broadcast."""
    return compact_registry(_filtered(t))


def _filtered(t: Tables) -> DataFrame:
    return filtered_token_log(t.token_log(), t.schema_versions())


def _classified(t: Tables) -> DataFrame:
    return logs.classify_token_events(t.token_log(), t.schema_versions())


# ------------------------------------------------------------------ projections


def extract_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen raw attribute columns per span row (null when absent)."""
    wide = span_ops.extract_attributes(Tables(spark, tables_dir).span_rows())
    return wide.select("partition", "offset", "span_id", *span_ops.RAW_ATTRIBUTE_COLUMNS)


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve attribute columns with defaults for absent keys."""
    wide = span_ops.fill_defaults(span_ops.extract_attributes(Tables(spark, tables_dir).span_rows()))
    return wide.select("partition", "offset", "span_id", *span_ops.FILLED_COLUMNS)


def qualify_span_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span names padded to package.Class.method."""
    df = span_ops.qualify_span_names(Tables(spark, tables_dir).span_rows())
    return df.select("partition", "offset", "span_id", "name", "name_fqn")


def resolve_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operation name chosen for each span."""
    wide = span_ops.resolve_operations(span_ops.extract_attributes(Tables(spark, tables_dir).span_rows()))
    return wide.select("partition", "offset", "span_id", "operation_fqn")


def normalize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace, span and parent IDs as lowercase hex; null for a too-short ID."""
    df = span_ops.normalize_ids(Tables(spark, tables_dir).span_rows())
    return df.select(
        "partition",
        "offset",
        F.col("span_id").alias("raw_span_id"),
        F.col("trace_id_hex").alias("trace_id"),
        F.col("span_id_hex").alias("span_id"),
        F.col("parent_span_id_hex").alias("parent_span_id"),
    )


def normalize_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end in epoch milliseconds."""
    df = span_ops.normalize_times(Tables(spark, tables_dir).span_rows())
    return df.select("partition", "offset", "span_id", "start_ns", "end_ns", "start_ms", "end_ms")


def canonical_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical record of every span row, unvalidated."""
    return span_ops.canonical_spans(span_ops.span_fields(Tables(spark, tables_dir).span_rows()))


def ingest_span_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical records of the span rows that are well formed and authorized."""
    t = Tables(spark, tables_dir)
    return accepted_canonical(validation.checked_fields(t.span_rows(), _registry(t)))


def key_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted canonical spans keyed by their landscape token."""
    return span_ops.key_by_token(ingest_span_rows(spark, tables_dir))


def span_durations(fields: DataFrame) -> DataFrame:
    """Example projection: token, hex IDs, operation and duration in milliseconds."""
    return fields.select(
        "landscape_token",
        F.col("trace_id_hex").alias("trace_id"),
        F.col("span_id_hex").alias("span_id"),
        "operation_fqn",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
    )


def custom_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted spans converted with ``span_durations`` instead of the canonical record."""
    t = Tables(spark, tables_dir)
    checked = validation.checked_fields(t.span_rows(), _registry(t))
    accepted = checked.where(F.col("reject_reason").isNull())
    return span_ops.custom_projection(accepted, span_durations)


# ------------------------------------------------------------------ checks


def _checks(spark: SparkSession, tables_dir: str, checks: dict) -> DataFrame:
    fields = span_ops.span_fields(Tables(spark, tables_dir).span_rows())
    return fields.select("partition", "offset", "span_id", *[c.alias(n) for n, c in checks.items()])


def check_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """start_ok and end_ok per span row."""
    return _checks(spark, tables_dir, validation.time_checks())


def check_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """token_ok and secret_ok per span row."""
    return _checks(spark, tables_dir, validation.credential_checks())


def check_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """host_name_ok and host_ip_ok per span row."""
    return _checks(spark, tables_dir, validation.host_checks())


def check_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """app_name_ok and app_language_ok per span row."""
    return _checks(spark, tables_dir, validation.application_checks())


def check_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """operation_ok per span row."""
    return _checks(spark, tables_dir, validation.operation_check())


def check_k8s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k8s_ok per span row."""
    return _checks(spark, tables_dir, validation.k8s_check())


def checked_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every span row with its first failed rule, lookup on."""
    t = Tables(spark, tables_dir)
    return validation.checked_spans(t.span_rows(), _registry(t))


def valid_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span rows that pass every rule, lookup on."""
    return validation.valid_spans(checked_spans(spark, tables_dir))


def valid_spans_without_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span rows that pass every rule with the token lookup switched off."""
    return validation.valid_spans(validation.checked_spans(Tables(spark, tables_dir).span_rows()))


def rejected_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected span rows with their reason, without secret or attributes."""
    t = Tables(spark, tables_dir)
    return validation.rejected_spans(validation.checked_fields(t.span_rows(), _registry(t)))


def freshness_rules() -> list[tuple[str, object]]:
    """Example rule list: a start time, not older than a day before arrival, a short name."""
    arrival_ns = F.unix_micros(F.col("arrival_ts")) * F.lit(1000)
    return [
        ("no_start", F.col("start_ns") > 0),
        ("stale", F.col("start_ns") >= arrival_ns - F.lit(86_400_000_000_000)),
        ("long_name", F.char_length(F.col("name")) <= 200),
    ]


def custom_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span rows validated with ``freshness_rules`` in place of the built-in rules."""
    spans = Tables(spark, tables_dir).span_rows()
    return validation.custom_rules(spans, freshness_rules()).select(*SPAN_ROW_COLUMNS, "reject_reason")


# ------------------------------------------------------------------ counters


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, valid and invalid span rows, lookup on."""
    return metrics.ingest_counts(checked_spans(spark, tables_dir))


def payload_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span counters over decodable trace records, plus dead-lettered records."""
    t = Tables(spark, tables_dir)
    return ingest_outputs(t.payloads(), registry=_registry(t)).counts


def ingest_counts_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per 20-second arrival window."""
    return metrics.ingest_counts_by_interval(checked_spans(spark, tables_dir))


def reject_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected span rows per reason."""
    return metrics.reject_counts_by_reason(checked_spans(spark, tables_dir))


def ingest_counts_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per landscape token."""
    t = Tables(spark, tables_dir)
    return metrics.ingest_counts_by_token(validation.checked_fields(t.span_rows(), _registry(t)))


def ingest_counts_by_token_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per landscape token and 20-second arrival window."""
    t = Tables(spark, tables_dir)
    return metrics.ingest_counts_by_token_interval(validation.checked_fields(t.span_rows(), _registry(t)))


def dead_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-lettered trace and token records per source and error kind."""
    t = Tables(spark, tables_dir)
    payload_letters = logs.corrupt_payloads(logs.decode_payloads(t.payloads()))
    return metrics.dead_letter_counts(payload_letters, logs.corrupt_token_events(_classified(t)))


def unauthorized_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why spans fail authorization at their arrival, per sender."""
    t = Tables(spark, tables_dir)
    intervals = snapshot(validity_intervals(_filtered(t)))
    refused = validation.checked_fields(t.span_rows(), intervals=intervals).where("reject_reason = 'unauthorized'")
    return metrics.unauthorized_causes(with_unauthorized_cause(refused, intervals))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span contents delivered more than once."""
    return metrics.repeated_spans(Tables(spark, tables_dir).span_rows())


# ------------------------------------------------------------------ landscapes


def trace_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing parents per trace, and how many of them validation removed."""
    t = Tables(spark, tables_dir)
    fields = validation.checked_fields(t.span_rows(), _registry(t))
    judged = snapshot(fields.select(*span_ops.canonical_columns(), "reject_reason"))
    accepted = judged.where(F.col("reject_reason").isNull()).drop("reject_reason").distinct()
    return structure.trace_completeness(accepted, judged.where(F.col("reject_reason").isNotNull()))


def operation_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The call graph between the operations of each landscape."""
    return structure.operation_calls(snapshot(ingest_span_rows(spark, tables_dir).distinct()))


def landscape_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts, applications, packages, classes and methods of each landscape."""
    return structure.landscape_structure(ingest_span_rows(spark, tables_dir).distinct())


def critical_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain of calls that held up the end of each trace."""
    return critical.critical_paths(ingest_span_rows(spark, tables_dir))


def peak_parallel_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many spans of each application ran at once at its busiest moment."""
    return summaries.peak_parallel_spans(ingest_span_rows(spark, tables_dir))


def operation_latency(
    spark: SparkSession, tables_dir: str, from_ms: int | None = None, to_ms: int | None = None
) -> DataFrame:
    """Quantiles of the durations of each operation, from a stored table of hourly sketches."""
    hourly = snapshot(summaries.hourly_durations(ingest_span_rows(spark, tables_dir).distinct()), "hourly-durations")
    return summaries.operation_latency(hourly, from_ms, to_ms)


def trace_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traces per tenant and day, and those active the day before, from a stored table of daily sketches."""
    daily = snapshot(summaries.daily_traces(ingest_span_rows(spark, tables_dir)), "daily-traces")
    return summaries.trace_carryover(daily)


def commit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations that came, went or changed their duration from one commit of an application to the next."""
    t = Tables(spark, tables_dir)
    accepted = accepted_with_arrival(validation.checked_fields(t.span_rows(), _registry(t)))
    return commits.commit_changes(accepted.groupBy(*CANONICAL_COLUMNS).agg(F.min("arrival_ts").alias("first_arrival")))


# ------------------------------------------------------------------ whole flows


def _written_spans(outputs: IngestOutputs, out: str) -> DataFrame:
    """Write spans, rejects, counts and dead letters below ``out``; returns the accepted spans."""
    write_ingest_outputs(outputs, out)
    return streams.read_stream_spans(outputs.judged.sparkSession, out)


def ingest_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch flow over the raw trace log, write all its outputs and read the accepted spans."""
    t = Tables(spark, tables_dir)
    return _written_spans(ingest_outputs(t.payloads(), registry=_registry(t)), work_path(spark, "ingest"))


def replay_ingest_spans_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch flow with each span authorized as of its record's arrival."""
    t = Tables(spark, tables_dir)
    intervals = validity_intervals(_filtered(t))
    return _written_spans(ingest_outputs(t.payloads(), intervals=intervals), work_path(spark, "replay"))


def _merged_history(t: Tables, filtered: DataFrame, buckets: int) -> SpanHistory:
    lookup = prepare_lookup(intervals=validity_intervals(filtered))
    history = SpanHistory(t.spark, work_path(t.spark, "span_history"), buckets)
    for day in arrival_days(t.payloads()):
        merge_history_day(history, t.payloads(), day, lookup)
    return history


def merge_span_history(spark: SparkSession, tables_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge the trace log into a stored span history, one arrival day after another, and read it back.

    ``buckets`` is the number of parts that the spans of one start day are split into.
    """
    t = Tables(spark, tables_dir)
    return _merged_history(t, _filtered(t), buckets).read()


def purge_deleted_tokens(spark: SparkSession, tables_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store the span history, erase the spans of tokens that are no longer registered, and read the rest."""
    t = Tables(spark, tables_dir)
    filtered = snapshot(_filtered(t))
    history = _merged_history(t, filtered, buckets)
    history.purge(compact_registry(filtered).select(F.col("key").alias("landscape_token")))
    return history.read()


def recover_early_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the spans that arrived before their token to a fresh span log and read them back."""
    t = Tables(spark, tables_dir)
    filtered = snapshot(_filtered(t))
    out = work_path(spark, "recovered_spans")
    append_early_spans(early_spans(t.payloads(), compact_registry(filtered), validity_intervals(filtered)), out)
    return read_committed(spark, out, "spans", schema=CANONICAL_SPAN.toDDL()).select(*CANONICAL_COLUMNS)


def encode_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted span rows as keyed, framed Avro records."""
    t = Tables(spark, tables_dir)
    schema_id = latest_schema_id(t.schema_versions(), SPAN_SUBJECT)
    return encode_span_records(ingest_span_rows(spark, tables_dir), schema_id)


def publish_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the flow over the trace log and publish accepted spans as Avro records.

    Records go to a topic-shaped folder and dead letters to their own table;
    the published records are read back.
    """
    t = Tables(spark, tables_dir)
    schema_id = latest_schema_id(t.schema_versions(), SPAN_SUBJECT)
    outputs = judged_once(ingest_outputs(t.payloads(), registry=_registry(t)))
    out = work_path(spark, "publish_spans")
    encode_span_records(outputs.accepted, schema_id).write.mode("append").parquet(os.path.join(out, "spans"))
    outputs.dead_letters.write.mode("append").parquet(os.path.join(out, "dead_letters"))
    return spark.read.parquet(os.path.join(out, "spans"))


def write_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted spans to a fresh span log folder and read them back."""
    out = work_path(spark, "span_log")
    write_span_log(ingest_span_rows(spark, tables_dir), out)
    return read_spans(spark, out)


# ------------------------------------------------------------------ trace log


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trace log as stored, with its fixed schema."""
    return Tables(spark, tables_dir).payloads()


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trace record with its nested resource, scope and span groups, or why it did not decode."""
    return logs.decode_payloads(Tables(spark, tables_dir).payloads())


def corrupt_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace records that are null or do not decode."""
    return logs.corrupt_payloads(logs.decode_payloads(Tables(spark, tables_dir).payloads()))


def flatten_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per span of the decodable trace records."""
    return logs.flatten_spans(logs.decode_payloads(Tables(spark, tables_dir).payloads()))


# ------------------------------------------------------------------ token log


def read_token_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token log as stored, key as text, tombstones kept."""
    return Tables(spark, tables_dir).token_log()


def decode_token_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed token events; tombstones have a null event, corrupt records go to a dead-letter table."""
    classified = snapshot(_classified(Tables(spark, tables_dir)))
    logs.corrupt_token_events(classified).write.parquet(work_path(spark, "token_dead_letters"))
    return logs.decode_token_events(classified)


def corrupt_token_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token records whose value does not decode, with the first failed check."""
    return logs.corrupt_token_events(_classified(Tables(spark, tables_dir)))


def filter_token_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token creations and tombstones."""
    return filter_token_rows(logs.decode_token_events(_classified(Tables(spark, tables_dir))))


def ignored_token_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded token events the registry ignores."""
    return ignored_token_rows(logs.decode_token_events(_classified(Tables(spark, tables_dir))))


def token_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current registry: one row per live key."""
    return compact_registry(_filtered(Tables(spark, tables_dir)))


def token_registry_asof(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_REGISTRY_INSTANT
) -> DataFrame:
    """The registry as it stood at ``at``."""
    return compact_registry_asof(_filtered(Tables(spark, tables_dir)), parse_instant(at))


def merge_token_registry(
    spark: SparkSession, tables_dir: str, at: str = DEFAULT_REGISTRY_INSTANT
) -> DataFrame:
    """Store the registry as of ``at``, then merge every later change into it."""
    t = Tables(spark, tables_dir)
    filtered = _filtered(t)
    instant = parse_instant(at)
    path = work_path(spark, "registry_snapshot")
    compact_registry_asof(filtered, instant).write.parquet(path)
    stored = spark.read.schema(REGISTRY).parquet(path)
    return merge_registry(stored, filtered, instant)


def token_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival-time interval during which each registry entry was live."""
    return validity_intervals(_filtered(Tables(spark, tables_dir)))


def token_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token was created, had its secret changed and was deleted."""
    return churn(_filtered(Tables(spark, tables_dir)))


def write_token_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the filtered token log to a fresh changelog folder and read it back."""
    out = work_path(spark, "token_changelog")
    write_changelog(_filtered(Tables(spark, tables_dir)), out)
    return read_token_changelog(spark, out)


def encode_token_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filtered token log as keyed, framed Avro records."""
    t = Tables(spark, tables_dir)
    schema_id = latest_schema_id(t.schema_versions(), TOKEN_CHANGELOG_SUBJECT)
    return encode_token_records(_filtered(t), schema_id)


# ------------------------------------------------------------------ authorization


def _filled(t: Tables) -> DataFrame:
    return span_ops.fill_defaults(span_ops.extract_attributes(t.span_rows()))


def authorized_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span rows whose token and secret match a live registry entry."""
    t = Tables(spark, tables_dir)
    return authorized_span_rows(_filled(t), _registry(t)).select(*SPAN_ROW_COLUMNS)


def known_token_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span rows whose token is registered."""
    t = Tables(spark, tables_dir)
    return known_token_span_rows(_filled(t), _registry(t)).select(*SPAN_ROW_COLUMNS)


def unknown_token_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span rows whose token is not registered."""
    t = Tables(spark, tables_dir)
    return unknown_token_span_rows(_filled(t), _registry(t)).select(*SPAN_ROW_COLUMNS)


def authorized_spans_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span rows authorized by the registry as it stood at their arrival."""
    t = Tables(spark, tables_dir)
    judged = with_authorization_asof(_filled(t), validity_intervals(_filtered(t)))
    return judged.where(F.col(AUTHORIZED)).select(*SPAN_ROW_COLUMNS)


# ------------------------------------------------------------------ streams


def _streamed_changelog(spark: SparkSession, t: Tables, out: str) -> Callable[[], DataFrame]:
    """Stream the token log into a changelog folder to its end; returns the folder's reader."""
    query = streams.start_token_stream(
        t.token_log(stream=True),
        t.schema_versions(),
        out_dir=os.path.join(out, "tokens"),
        checkpoint=os.path.join(out, "tokens_checkpoint"),
        trigger="available_now",
    )
    query.awaitTermination()
    return lambda: streams.read_changelog(spark, os.path.join(out, "tokens"), keep_batch_id=True)


def stream_ingest_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the span stream over the trace log to the end and read the accepted spans back."""
    t = Tables(spark, tables_dir)
    out = work_path(spark, "span_stream")
    query = streams.start_span_stream(
        t.payloads(stream=True),
        changelog=_streamed_changelog(spark, t, out),
        out_dir=os.path.join(out, "output"),
        checkpoint=os.path.join(out, "checkpoint"),
        trigger="available_now",
    )
    query.awaitTermination()
    return streams.read_stream_spans(spark, os.path.join(out, "output"))


def stream_token_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the token log into a changelog and build the registry from it."""
    t = Tables(spark, tables_dir)
    out = work_path(spark, "token_stream")
    return compact_registry(_streamed_changelog(spark, t, out)())


def stream_ingest_counts_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream span rows into per-interval counts and read the summed windows back."""
    t = Tables(spark, tables_dir)
    out = work_path(spark, "count_stream")
    query = streams.start_count_stream(
        t.span_rows(stream=True),
        changelog=_streamed_changelog(spark, t, out),
        out_dir=os.path.join(out, "output"),
        checkpoint=os.path.join(out, "checkpoint"),
        trigger="available_now",
    )
    query.awaitTermination()
    return streams.read_stream_counts(spark, os.path.join(out, "output"))


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream span rows into active stretches of each tenant and read them back with the silences between."""
    out = work_path(spark, "gap_stream")
    query = streams.start_gap_stream(
        Tables(spark, tables_dir).span_rows(stream=True),
        out_dir=os.path.join(out, "output"),
        checkpoint=os.path.join(out, "checkpoint"),
        trigger="available_now",
    )
    query.awaitTermination()
    return streams.read_stream_gaps(spark, os.path.join(out, "output"))


def stream_first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trace log and pass on each accepted span unless an equal one came within a day before."""
    t = Tables(spark, tables_dir)
    out = work_path(spark, "first_delivery_stream")
    query = deliveries.start_first_delivery_stream(
        t.payloads(stream=True),
        prepare_lookup(registry=_registry(t)),
        out_dir=os.path.join(out, "output"),
        checkpoint=os.path.join(out, "checkpoint"),
        trigger="available_now",
    )
    query.awaitTermination()
    return deliveries.read_first_deliveries(spark, os.path.join(out, "output"))
