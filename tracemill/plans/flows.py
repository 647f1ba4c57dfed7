"""End-to-end flows built from the operators.

The span path is: read -> decode -> flatten -> extract attributes -> fill
defaults -> resolve operations -> authorize (join with the registry) ->
validate -> normalize -> canonical record. Spans are never shuffled on this
path: the registry is joined by broadcast when its checked size allows, and
every other step is a projection or filter.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.config import ATTRIBUTE_KEYS, DEFAULT_BROADCAST_MAX_ROWS, DEFAULT_COUNT_INTERVAL
from tracemill.operators import metrics
from tracemill.operators.auth import AUTHORIZED, CredentialLookup, apply_lookup, prepare_lookup
from tracemill.operators.common import snapshot
from tracemill.operators.spans import canonical_columns, span_fields
from tracemill.operators.tokens import (
    filter_token_events,
    token_registry,
    token_validity_intervals,
)
from tracemill.operators.validation import apply_rules, builtin_rules, checked_fields, rejected_spans
from tracemill.schemas import CANONICAL_COLUMNS
from tracemill.sources.history import SpanHistory
from tracemill.sources.logs import (
    classify_token_events,
    corrupt_payloads,
    decode_payloads,
    decode_token_events,
    flatten_spans,
    spans_and_dead_letters,
)
from tracemill.sources.sinks import write_spans
from tracemill.streaming.commits import attempt_path, commit, committed, new_attempt, read_committed


# What the span log remembers of each recovered span.
RECOVERED = "partition int, offset long, digest string, copy int"


def filtered_token_log(token_log: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Decode the raw token log and keep creations and tombstones."""
    return filter_token_events(decode_token_events(classify_token_events(token_log, schema_versions)))


def registry_snapshot(token_log: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Build the current registry from the raw token log and store it once."""
    return snapshot(token_registry(filtered_token_log(token_log, schema_versions)))


def intervals_snapshot(token_log: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Build the token validity intervals from the raw token log and store them once."""
    return snapshot(token_validity_intervals(filtered_token_log(token_log, schema_versions)))


def accepted_canonical(checked: DataFrame) -> DataFrame:
    """Canonical records of the spans that passed every rule."""
    return checked.where(F.col("reject_reason").isNull()).select(*canonical_columns())


def accepted_with_arrival(checked: DataFrame) -> DataFrame:
    """Canonical records of the spans that passed every rule, with ``arrival_ts``."""
    return checked.where(F.col("reject_reason").isNull()).select(*canonical_columns(), "arrival_ts")


def ingest_span_rows(
    spans: DataFrame,
    registry: DataFrame | None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Canonical records of well-formed, authorized spans from flattened span rows."""
    return accepted_canonical(checked_fields(spans, registry, None, broadcast_max_rows))


@dataclass
class IngestOutputs:
    """The lazily defined outputs of one run of the batch flow.

    ``judged`` holds every span with its ``reject_reason`` and every dead letter.
    """

    judged: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    dead_letters: DataFrame
    counts: DataFrame


def ingest_outputs(
    payloads: DataFrame,
    registry: DataFrame | None = None,
    intervals: DataFrame | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> IngestOutputs:
    """Define every output of the batch flow over a raw trace log.

    With ``registry`` each span is judged against the current registry; with
    ``intervals`` against the registry as of its record's arrival.
    """
    # The decoder reads only the attributes the flow uses, as columns.
    requests = decode_payloads(payloads, attribute_keys=ATTRIBUTE_KEYS)
    spans = flatten_spans(requests)
    lookup = prepare_lookup(registry, intervals, broadcast_max_rows)
    checked = checked_fields(spans, lookup=lookup)
    judged = checked_fields(spans_and_dead_letters(requests), lookup=lookup)
    return IngestOutputs(
        judged=judged,
        accepted=accepted_canonical(checked),
        rejected=rejected_spans(checked),
        dead_letters=corrupt_payloads(requests),
        counts=metrics.payload_ingest_counts(judged),
    )


def judged_once(outputs: IngestOutputs) -> IngestOutputs:
    """The same outputs, read from a stored table of judged spans, so decoding and rules run once."""
    columns = [
        *CANONICAL_COLUMNS, "trace_id_hex", "span_id_hex", "parent_span_id_hex", "start_ns", "end_ns",
        "topic", "partition", "offset", "arrival_ts", "value", "decode_error", "reject_reason",
    ]
    judged = snapshot(outputs.judged.select(*columns), "judged-spans")
    spans = judged.where(F.col("decode_error").isNull())
    return IngestOutputs(
        judged=judged,
        accepted=accepted_canonical(spans),
        rejected=rejected_spans(spans),
        dead_letters=corrupt_payloads(judged),
        counts=metrics.payload_ingest_counts(judged),
    )


def next_batch(spark: SparkSession, out_dir: str) -> int:
    """The number that follows the last committed one below ``out_dir``."""
    last = committed(spark, out_dir).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else last + 1


def write_ingest_outputs(outputs: IngestOutputs, out_dir: str, batch_id: int | None = None) -> None:
    """Write accepted spans, rejects, counts and dead letters below ``out_dir`` and commit them.

    All four go to a fresh attempt folder, which is committed afterwards, so a
    run that failed half way is never read. A micro-batch gives its
    ``batch_id`` and is read once however often it is tried; a batch run takes the
    next free number. One folder is for one stream or for batch runs, not for both.
    """
    spark, attempt = outputs.judged.sparkSession, new_attempt()
    if batch_id is None:
        batch_id = next_batch(spark, out_dir)
    outputs = judged_once(outputs)

    def target(name: str) -> str:
        return attempt_path(out_dir, name, batch_id, attempt)

    write_spans(outputs.accepted, target("spans"))
    outputs.rejected.write.mode("append").parquet(target("rejects"))
    outputs.counts.write.mode("append").parquet(target("counts"))
    outputs.dead_letters.write.mode("append").parquet(target("dead_letters"))
    commit(spark, out_dir, batch_id, attempt)


def accepted_arrivals(payloads: DataFrame, lookup: CredentialLookup) -> DataFrame:
    """Canonical records of the accepted spans of a trace log, with ``arrival_ts``."""
    spans = flatten_spans(decode_payloads(payloads, attribute_keys=ATTRIBUTE_KEYS))
    return accepted_with_arrival(checked_fields(spans, lookup=lookup))


def arrival_days(payloads: DataFrame) -> list[int]:
    """Days, counted from 1970 in UTC, on which trace records arrived."""
    days = payloads.select(F.floor(F.unix_seconds("timestamp") / 86_400).alias("day")).distinct()
    return sorted(r["day"] for r in days.collect())


def merge_history_day(history: SpanHistory, payloads: DataFrame, day: int, lookup: CredentialLookup) -> None:
    """Merge the accepted spans of the records that arrived on ``day`` into the stored history."""
    start, end = (F.timestamp_seconds(F.lit(d * 86_400)) for d in (day, day + 1))
    arrived = payloads.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    history.merge(accepted_arrivals(arrived, lookup).withColumnRenamed("arrival_ts", "first_arrival"))


def early_spans(payloads: DataFrame, registry: DataFrame, intervals: DataFrame) -> DataFrame:
    """Spans that only the lookup at their arrival rejects: ``registry`` knows their token and secret by now.

    Both verdicts come from one pass over the log. The canonical records carry the
    partition and offset of their source record.
    """
    fields = span_fields(flatten_spans(decode_payloads(payloads, attribute_keys=ATTRIBUTE_KEYS)))
    now = apply_lookup(fields, prepare_lookup(registry=registry)).withColumnRenamed(AUTHORIZED, "authorized_now")
    both = apply_lookup(now, prepare_lookup(intervals=intervals))
    judged = apply_rules(both, builtin_rules(F.col("authorized_now")))
    return judged.where(F.col("reject_reason").isNull() & ~F.col(AUTHORIZED)).select(*canonical_columns(), "partition", "offset")


def recover_early_spans(early: DataFrame, out_dir: str) -> None:
    """Append ``early_spans`` to the span log below ``out_dir``, each once however often this runs.

    The log remembers what it recovered: source record, digest of the canonical
    record, and the number of the copy, since one record can hold equal spans. A
    later run adds only what has become known since. Spans and memory are
    committed together.
    """
    spark = early.sparkSession
    source = ["partition", "offset", "digest"]
    digest = F.sha2(F.to_json(F.struct(*CANONICAL_COLUMNS)), 256)
    copy = F.row_number().over(Window.partitionBy(*source).orderBy("digest"))
    found = early.withColumn("digest", digest).withColumn("copy", copy)
    known = read_committed(spark, out_dir, "recovered", schema=RECOVERED)
    found = snapshot(found.join(known, [*source, "copy"], "left_anti"), "early-spans")
    if found.limit(1).count() == 0:
        return
    batch_id, attempt = next_batch(spark, out_dir), new_attempt()
    write_spans(found.select(*CANONICAL_COLUMNS), attempt_path(out_dir, "spans", batch_id, attempt))
    found.select(*source, "copy").write.parquet(attempt_path(out_dir, "recovered", batch_id, attempt))
    commit(spark, out_dir, batch_id, attempt)


def counts_by_interval(checked: DataFrame, every: str = DEFAULT_COUNT_INTERVAL) -> DataFrame:
    """Ingest counts per arrival interval of a checked table."""
    return metrics.ingest_counts_by_interval(checked, every)


def parse_instant(at: _dt.datetime | str) -> str:
    """Normalize an instant to ISO text with an explicit zone, so the session zone does not matter.

    A naive ``datetime`` is taken as UTC; text is passed through unchanged.
    """
    if isinstance(at, _dt.datetime):
        if at.tzinfo is None:
            at = at.replace(tzinfo=_dt.timezone.utc)
        return at.astimezone(_dt.timezone.utc).isoformat()
    return at
