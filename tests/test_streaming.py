"""File-stream runs: restarts from the checkpoint, retries and registry changes between batches."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import rows_of_spark
from tracemill.config import REJECT_REASONS
from tracemill.plans import jobs
from tracemill.plans.flows import filtered_token_log, ingest_outputs, registry_snapshot, write_ingest_outputs
from tracemill.schemas import TOKEN_EVENTS
from tracemill.operators.tokens import token_registry
from tracemill.sources.logs import read_payloads, read_schema_versions, read_span_rows, read_token_log
from tracemill.sources.sinks import read_token_changelog, write_token_changelog
from tracemill.streaming import flows as streams


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files, in row order."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_span_stream_restart_matches_batch(spark, small_tables, scratch):
    staging = os.path.join(scratch, "staging")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staging)
    os.makedirs(incoming)
    files = _split(os.path.join(small_tables, "otlp_payloads.parquet"), staging, 3)
    versions = read_schema_versions(spark, os.path.join(small_tables, "schema_versions.parquet"))
    tokens = read_token_log(spark, os.path.join(small_tables, "token_events.parquet"))
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        stream = read_payloads(spark, incoming, stream=True, options={"maxFilesPerTrigger": "1"})
        q = streams.start_span_stream(
            stream, lambda: filtered_token_log(tokens, versions), out, ckpt, trigger="available_now"
        )
        q.awaitTermination()

    for f in files[:2]:
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    run()
    first = streams.read_stream_spans(spark, out).count()
    os.rename(files[2], os.path.join(incoming, os.path.basename(files[2])))
    run()
    run()  # nothing new: must add nothing

    expected = jobs.ingest_spans(spark, small_tables)
    got = streams.read_stream_spans(spark, out)
    assert first < got.count()
    assert rows_of_spark(got) == rows_of_spark(expected)
    counts = streams.read_stream_output(spark, out, "counts").agg(
        F.sum("received").alias("received"), F.sum("valid").alias("valid"),
        F.sum("invalid").alias("invalid"), F.sum("dead_letters").alias("dead"),
    ).first()
    batch_counts = jobs.payload_ingest_counts(spark, small_tables).first()
    assert (counts["received"], counts["valid"], counts["invalid"], counts["dead"]) == tuple(batch_counts)


def test_retried_batch_is_read_once(spark, small_tables, scratch):
    payloads = read_payloads(spark, os.path.join(small_tables, "otlp_payloads.parquet"))
    versions = read_schema_versions(spark, os.path.join(small_tables, "schema_versions.parquet"))
    tokens = read_token_log(spark, os.path.join(small_tables, "token_events.parquet"))
    registry = registry_snapshot(tokens, versions)
    for _ in range(2):
        write_ingest_outputs(ingest_outputs(payloads, registry=registry), scratch, batch_id=7)
    assert streams.read_stream_spans(spark, scratch).count() == ingest_outputs(payloads, registry=registry).accepted.count()


def test_tombstone_between_batches_takes_effect(spark, small_tables, scratch):
    """A token removed from the changelog after batch 0 rejects the same span in batch 1."""
    payload_file = os.path.join(small_tables, "otlp_payloads.parquet")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    changelog_dir = os.path.join(scratch, "changelog")
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    versions = read_schema_versions(spark, os.path.join(small_tables, "schema_versions.parquet"))
    tokens = read_token_log(spark, os.path.join(small_tables, "token_events.parquet"))
    write_token_changelog(filtered_token_log(tokens, versions), changelog_dir)

    accepted = jobs.ingest_spans(spark, small_tables)
    token = accepted.groupBy("landscape_token").count().orderBy(F.desc("count")).first()["landscape_token"]

    def run():
        stream = read_payloads(spark, incoming, stream=True)
        q = streams.start_span_stream(
            stream, lambda: read_token_changelog(spark, changelog_dir), out, ckpt, trigger="available_now"
        )
        q.awaitTermination()

    table = pq.read_table(payload_file)
    pq.write_table(table, os.path.join(incoming, "batch0.parquet"))
    run()
    # Delete the token: a tombstone with a later offset than any record.
    tomb = spark.createDataFrame([(token, 0, 10**12, dt.datetime(2026, 3, 9), None)], TOKEN_EVENTS)
    write_token_changelog(tomb, changelog_dir)
    pq.write_table(table, os.path.join(incoming, "batch1.parquet"))
    run()

    spans = streams.read_stream_output(spark, out, "spans", keep_batch_id=True)
    per_batch = {
        r["batch_id"]: r["n"]
        for r in spans.where(F.col("landscape_token") == token).groupBy("batch_id").agg(F.count("*").alias("n")).collect()
    }
    assert per_batch.get(0, 0) > 0 and per_batch.get(1, 0) == 0
    rejects = streams.read_stream_output(spark, out, "rejects", keep_batch_id=True)

    later = REJECT_REASONS[REJECT_REASONS.index("unauthorized"):]

    def rejected(batch_id, reasons):
        return rejects.where((F.col("batch_id") == batch_id) & F.col("reject_reason").isin(*reasons)
                             & (F.col("landscape_token") == token)).count()

    # Spans accepted in batch 0, and those that failed the lookup or a later rule
    # there, all stop at the lookup in batch 1; no span gets a later reason.
    assert rejected(1, ["unauthorized"]) == per_batch[0] + rejected(0, later)
    assert rejected(1, later[1:]) == 0


def test_token_stream_restart_keeps_changelog_whole(spark, medium_tables, scratch):
    staging = os.path.join(scratch, "staging")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staging)
    os.makedirs(incoming)
    files = _split(os.path.join(medium_tables, "token_events.parquet"), staging, 3)
    versions = read_schema_versions(spark, os.path.join(medium_tables, "schema_versions.parquet"))
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        stream = read_token_log(spark, incoming, stream=True, options={"maxFilesPerTrigger": "1"})
        streams.start_token_stream(stream, versions, out, ckpt, trigger="available_now").awaitTermination()

    os.rename(files[0], os.path.join(incoming, os.path.basename(files[0])))
    run()
    for f in files[1:]:
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    run()
    run()
    changelog = streams.read_changelog(spark, out)
    assert rows_of_spark(changelog) == rows_of_spark(jobs.filter_token_events(spark, medium_tables))
    assert rows_of_spark(token_registry(changelog)) == rows_of_spark(jobs.token_registry(spark, medium_tables))
    letters = streams.read_stream_output(spark, out, "dead_letters")
    assert letters.count() == jobs.corrupt_token_events(spark, medium_tables).count()


def test_count_stream_restart_matches_batch(spark, medium_tables, scratch):
    staging = os.path.join(scratch, "staging")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staging)
    os.makedirs(incoming)
    files = _split(os.path.join(medium_tables, "span_rows.parquet"), staging, 4)
    versions = read_schema_versions(spark, os.path.join(medium_tables, "schema_versions.parquet"))
    tokens = read_token_log(spark, os.path.join(medium_tables, "token_events.parquet"))
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        stream = read_span_rows(spark, incoming, stream=True)
        streams.start_count_stream(
            stream, lambda: filtered_token_log(tokens, versions), out, ckpt, trigger="available_now"
        ).awaitTermination()

    # Later files first: rows arrive out of arrival-time order across batches.
    for f in reversed(files[2:]):
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    run()
    for f in files[:2]:
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    run()
    run()
    got = sorted(tuple(r) for r in streams.read_stream_counts(spark, out).collect())
    want = sorted(tuple(r) for r in jobs.ingest_counts_by_interval(spark, medium_tables).collect())
    assert got == want


def test_incremental_registry_equals_full_compaction(spark, medium_tables, scratch):
    versions = read_schema_versions(spark, os.path.join(medium_tables, "schema_versions.parquet"))
    tokens = read_token_log(spark, os.path.join(medium_tables, "token_events.parquet"))
    log = filtered_token_log(tokens, versions)
    changelog_dir = os.path.join(scratch, "changelog")
    out = os.path.join(scratch, "out")
    bounds = sorted(r["offset"] for r in log.select("offset").distinct().collect())
    cuts = [bounds[len(bounds) // 3], bounds[2 * len(bounds) // 3], bounds[-1] + 1]
    low = -1
    for batch_id, cut in enumerate(cuts):
        write_token_changelog(log.where((F.col("offset") > low) & (F.col("offset") <= cut)), changelog_dir)
        low = cut
        registry = streams.batch_registry(spark, lambda: read_token_changelog(spark, changelog_dir), out, batch_id)
        full = token_registry(read_token_changelog(spark, changelog_dir))
        assert rows_of_spark(registry) == rows_of_spark(full), batch_id
        # A retried batch reuses its stored snapshot.
        again = streams.batch_registry(spark, lambda: read_token_changelog(spark, changelog_dir), out, batch_id)
        assert rows_of_spark(again) == rows_of_spark(registry)


def test_records_that_land_late_still_count(spark, scratch):
    """Batch 1 of the changelog holds a creation and a tombstone with smaller offsets than batch 0 had."""
    from tracemill.streaming.commits import attempt_path, commit

    def event(token: str):
        return ("CREATED", (token, "owner-1", "made-up-key", 5, ""), "")

    at = dt.datetime(2026, 3, 2)
    batches = [
        [("a", 0, 10, at, event("a")), ("b", 0, 3, at, event("b")), ("c", 0, 9, at, event("c"))],
        [("d", 0, 5, at, event("d")), ("b", 0, 4, at, None), ("c", 0, 2, at, None)],
        [],
    ]
    tokens, out = os.path.join(scratch, "tokens"), os.path.join(scratch, "out")
    for batch_id, rows in enumerate(batches):
        if rows:
            spark.createDataFrame(rows, TOKEN_EVENTS).write.parquet(attempt_path(tokens, "changelog", batch_id, "a1"))
            commit(spark, tokens, batch_id, "a1")
        registry = streams.batch_registry(spark, lambda: streams.read_changelog(spark, tokens, keep_batch_id=True), out, batch_id)
        assert rows_of_spark(registry) == rows_of_spark(token_registry(streams.read_changelog(spark, tokens)))
    assert sorted(r["key"] for r in registry.collect()) == ["a", "c", "d"]
    assert not os.path.exists(os.path.join(out, "registry", "batch_id=2"))  # nothing new, nothing stored


def test_attributes_are_read_once_without_the_lookup(spark, small_tables):
    plan = jobs.valid_spans_without_lookup(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1
