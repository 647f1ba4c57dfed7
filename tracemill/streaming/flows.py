"""Checkpointed streaming versions of the flows.

Each stream runs its micro-batches through the batch operators inside
``foreachBatch``. Every run of a micro-batch writes its outputs to a fresh
attempt folder and then commits the batch (``commits``); readers take one
committed attempt per batch, so a restart from the checkpoint neither loses
nor repeats rows, even though ``foreachBatch`` itself is at-least-once.

The token registry is rebuilt from the changelog at the start of every
micro-batch and stored with its own commit; a retried batch reuses the stored
snapshot and so makes the same decisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracemill.config import DEFAULT_BROADCAST_MAX_ROWS, DEFAULT_COUNT_INTERVAL
from tracemill.operators import gaps, metrics
from tracemill.operators.tokens import filter_token_events, latest_per_key, live_entries
from tracemill.operators.validation import checked_spans
from tracemill.plans.flows import ingest_outputs, write_ingest_outputs
from tracemill.schemas import CANONICAL_COLUMNS, TOKEN_EVENT_COLUMNS
from tracemill.sources.logs import classify_token_events, corrupt_token_events, decode_token_events
from tracemill.streaming.commits import (
    GROUP,
    attempt_path,
    commit,
    committed_attempt,
    latest_commit_before,
    new_attempt,
    read_committed,
)

# The trigger interval the service commits at.
DEFAULT_TRIGGER_INTERVAL = "5 seconds"


def _trigger(writer, trigger: str | None):
    """``None`` or ``'available_now'`` runs a bounded backfill; otherwise a processing-time trigger."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start(
    rows: DataFrame, run_batch: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None
) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``run_batch``."""
    return _trigger(rows.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint), trigger).start()


def batch_registry(
    spark: SparkSession,
    changelog: Callable[[], DataFrame],
    out_dir: str,
    batch_id: int,
) -> DataFrame:
    """The registry snapshot a micro-batch uses, built once and stored for retries.

    ``changelog`` returns the filtered token log (creations and tombstones) as
    it stands now. With a ``batch_id`` column, as ``read_changelog`` gives it on
    request, only batches that the latest stored snapshot doesn't cover are
    read, and while there are none nothing is stored but one copy for each group
    of the commit log, so looking back stays short. Without it, the whole log
    is compacted each time. Snapshots keep tombstones, so a record that lands
    late never brings back or hides a newer one: the greatest offset wins.
    """
    attempt = committed_attempt(spark, out_dir, batch_id, log="registry")
    if attempt is not None:
        return _stored_registry(spark, out_dir, batch_id, attempt)
    log, covered = changelog(), -1
    if "batch_id" in log.columns:
        earlier = latest_commit_before(spark, out_dir, batch_id, "registry")
        before = covered
        if earlier is not None:
            before = spark.read.schema(_MARK).parquet(attempt_path(out_dir, "registry_marks", *earlier)).first()[0]
        log = log.where(F.col("batch_id") > F.lit(before))
        newest = log.agg(F.max("batch_id")).first()[0]
        if earlier is not None:
            if newest is None and earlier[0] // GROUP == batch_id // GROUP:
                return _stored_registry(spark, out_dir, *earlier)
            previous = spark.read.parquet(attempt_path(out_dir, "registry", *earlier))
            log = previous.unionByName(log.where(F.col("batch_id") <= F.lit(newest)).select(*previous.columns))
        covered = before if newest is None else newest
    attempt = new_attempt()
    latest_per_key(log).write.mode("append").parquet(attempt_path(out_dir, "registry", batch_id, attempt))
    spark.createDataFrame([(covered,)], _MARK).coalesce(1).write.mode("append").parquet(
        attempt_path(out_dir, "registry_marks", batch_id, attempt)
    )
    commit(spark, out_dir, batch_id, attempt, log="registry")
    return _stored_registry(spark, out_dir, batch_id, attempt)


def _stored_registry(spark: SparkSession, out_dir: str, batch_id: int, attempt: str) -> DataFrame:
    return live_entries(spark.read.parquet(attempt_path(out_dir, "registry", batch_id, attempt)))


# The last changelog batch that a snapshot covers.
_MARK = T.StructType([T.StructField("covered", T.LongType())])


def start_span_stream(
    payloads: DataFrame,
    changelog: Callable[[], DataFrame],
    out_dir: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER_INTERVAL,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> StreamingQuery:
    """Run the batch flow continuously over a streaming trace log.

    Writes ``spans``, ``rejects``, ``counts`` and ``dead_letters`` below
    ``out_dir`` per micro-batch, each judged against one registry snapshot.
    """
    spark = payloads.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        registry = batch_registry(spark, changelog, out_dir, batch_id)
        outputs = ingest_outputs(batch, registry=registry, broadcast_max_rows=broadcast_max_rows)
        write_ingest_outputs(outputs, out_dir, batch_id=batch_id)

    return start(payloads, run_batch, checkpoint, trigger)


def read_stream_output(spark: SparkSession, out_dir: str, name: str, keep_batch_id: bool = False) -> DataFrame:
    """One output of a stream: the committed attempt of every micro-batch."""
    df = read_committed(spark, out_dir, name)
    return df if keep_batch_id else df.drop("batch_id")


def read_stream_spans(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted canonical spans written by ``start_span_stream``."""
    return read_stream_output(spark, out_dir, "spans").select(*CANONICAL_COLUMNS)


def start_token_stream(
    token_log: DataFrame,
    schema_versions: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Decode a streaming token log and append the filtered changelog.

    Corrupt records go to ``dead_letters``; creations and tombstones go to
    ``changelog``, which span jobs read to build their registry.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        classified = classify_token_events(batch, schema_versions).persist()
        try:
            corrupt_token_events(classified).write.mode("append").parquet(
                attempt_path(out_dir, "dead_letters", batch_id, attempt)
            )
            filter_token_events(decode_token_events(classified)).write.mode("append").parquet(
                attempt_path(out_dir, "changelog", batch_id, attempt)
            )
        finally:
            classified.unpersist()
        commit(batch.sparkSession, out_dir, batch_id, attempt)

    return start(token_log, run_batch, checkpoint, trigger)


def read_changelog(spark: SparkSession, out_dir: str, keep_batch_id: bool = False) -> DataFrame:
    """The filtered changelog written by ``start_token_stream``."""
    batch = ["batch_id"] if keep_batch_id else []
    return read_stream_output(spark, out_dir, "changelog", keep_batch_id).select(*TOKEN_EVENT_COLUMNS, *batch)


def start_count_stream(
    span_rows: DataFrame,
    changelog: Callable[[], DataFrame],
    out_dir: str,
    checkpoint: str,
    every: str = DEFAULT_COUNT_INTERVAL,
    trigger: str | None = DEFAULT_TRIGGER_INTERVAL,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> StreamingQuery:
    """Per-interval ingest counts over streaming span rows.

    Each micro-batch writes its own partial counts per window; readers sum
    them (``read_stream_counts``). Rows that arrive after their window's
    watermark has passed still add to that window, so no late row is lost,
    and a retried batch replaces its own partial counts. Readers that want final
    windows only name a delay in ``read_stream_counts``.
    """
    spark = span_rows.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        registry = batch_registry(spark, changelog, out_dir, batch_id)
        checked = checked_spans(batch, registry, None, broadcast_max_rows)
        partial = metrics.ingest_counts_by_interval(checked, every)
        seen = batch.agg(F.max("arrival_ts").alias("max_arrival_ts"))
        attempt = new_attempt()
        partial.write.mode("append").parquet(attempt_path(out_dir, "counts", batch_id, attempt))
        seen.write.mode("append").parquet(attempt_path(out_dir, "progress", batch_id, attempt))
        commit(spark, out_dir, batch_id, attempt)

    return start(span_rows, run_batch, checkpoint, trigger)


def read_stream_counts(
    spark: SparkSession,
    out_dir: str,
    every: str = DEFAULT_COUNT_INTERVAL,
    watermark: str | None = None,
) -> DataFrame:
    """Sum the per-batch partial counts by window.

    With ``watermark``, only windows that ended before the latest arrival seen
    minus the watermark delay are returned.
    """
    partial = read_stream_output(spark, out_dir, "counts")
    total = partial.groupBy("window_start").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("received", "valid", "invalid")]
    )
    if watermark is None:
        return total
    # One value: the latest arrival time any batch has seen, minus the delay.
    horizon = (
        read_stream_output(spark, out_dir, "progress")
        .agg((F.max("max_arrival_ts") - F.expr(f"INTERVAL {watermark}")).alias("h"))
        .first()["h"]
    )
    if horizon is None:
        return total.where(F.lit(False))
    window_end = F.col("window_start") + F.expr(f"INTERVAL {every}")
    return total.where(window_end <= F.lit(horizon))


def start_gap_stream(
    span_rows: DataFrame,
    out_dir: str,
    checkpoint: str,
    silence: int = gaps.DEFAULT_SILENCE,
    trigger: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Active stretches of each tenant over streaming span rows.

    Each micro-batch writes the stretches of its own rows; readers join them
    (``read_stream_gaps``), so a late row can still lengthen a stretch or join two.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        gaps.active_stretches(batch, silence).write.mode("append").parquet(attempt_path(out_dir, "stretches", batch_id, attempt))
        commit(batch.sparkSession, out_dir, batch_id, attempt)

    return start(span_rows, run_batch, checkpoint, trigger)


def read_stream_gaps(spark: SparkSession, out_dir: str, silence: int = gaps.DEFAULT_SILENCE) -> DataFrame:
    """Active stretches so far, and when each silence after them ended."""
    return gaps.delivery_gaps(read_stream_output(spark, out_dir, "stretches"), silence)
