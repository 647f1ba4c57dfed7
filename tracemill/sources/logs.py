"""Readers of the trace and token logs, and their decoding into typed rows.

Logs are read with explicit schemas, never inferred, either as a table or as a
file stream. ``format`` and ``options`` pass through, so the same readers work
for Parquet landings of the broker topics or for the broker itself where the
Kafka connector is installed (the connector yields the same columns).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.config import TOKEN_EVENT_SUBJECTS
from tracemill.schemas import PAYLOAD_LOG, SCHEMA_VERSIONS, SPAN_ROWS, TOKEN_LOG
from tracemill.sources.avro import decode_token_body, frame_magic_ok, frame_schema_id
from tracemill.sources.otlp import decode_requests


def stream_location(path: str) -> tuple[str, dict]:
    """Where a file stream should look for ``path``, and the options it needs.

    A file stream watches a folder. A table stored as a single local file is
    streamed from its folder with a glob filter on its name.
    """
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(path) or ".", {"pathGlobFilter": os.path.basename(path)}
    return path, {}


def _reader(spark: SparkSession, schema, stream: bool, fmt: str, options: dict | None):
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader


def _load(spark, schema, path, stream, fmt, options) -> DataFrame:
    options = dict(options or {})
    if stream and path is not None and fmt != "kafka":
        path, extra = stream_location(path)
        options.update(extra)
    reader = _reader(spark, schema, stream, fmt, options)
    return reader.load(path) if path is not None else reader.load()


def read_payloads(
    spark: SparkSession,
    path: str | None,
    stream: bool = False,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read the trace log: key, value, topic, partition, offset, timestamp.

    Nothing is decoded or filtered; repeated records and null values stay.
    """
    df = _load(spark, PAYLOAD_LOG, path, stream, fmt, options)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PAYLOAD_LOG.fields])


def read_token_log(
    spark: SparkSession,
    path: str | None,
    stream: bool = False,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read the token log with the key as a UTF-8 string; tombstones (null values) stay."""
    df = _load(spark, TOKEN_LOG, path, stream, fmt, options)
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def read_span_rows(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read spans already flattened by an upstream collector."""
    return _load(spark, SPAN_ROWS, path, stream, "parquet", None)


def read_schema_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read the schema-registry contents."""
    return spark.read.schema(SCHEMA_VERSIONS).parquet(path)


# ---------------------------------------------------------------- trace payloads


def decode_payloads(payloads: DataFrame, attribute_keys: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Decode each trace record into its nested resource, scope and span groups.

    Output columns: topic, partition, offset, arrival_ts, decode_error, value
    (kept only for records that failed, for the dead-letter table) and
    resource_spans. One row per input record. With ``attribute_keys`` spans
    carry those attributes as columns instead of their attribute list.
    """
    return decode_requests(payloads.withColumnRenamed("timestamp", "arrival_ts"), attribute_keys)


def corrupt_payloads(requests: DataFrame) -> DataFrame:
    """Dead-letter rows: records whose value is null or does not decode."""
    return requests.where(F.col("decode_error").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        "value",
        F.col("decode_error").alias("error_kind"),
    )


def flatten_spans(requests: DataFrame) -> DataFrame:
    """One row per span across all resource and scope groups of decoded records.

    Empty lists emit nothing; only span-level attributes are carried.
    """
    good = requests.where(F.col("decode_error").isNull())
    resources = good.select(
        "partition", "offset", "arrival_ts", F.explode("resource_spans").alias("_r")
    )
    scopes = resources.select(
        "partition", "offset", "arrival_ts", F.explode("_r.scope_spans").alias("_s")
    )
    spans = scopes.select(
        "partition", "offset", "arrival_ts", F.explode("_s.spans").alias("_span")
    )
    return spans.select("partition", "offset", "arrival_ts", "_span.*")


def spans_and_dead_letters(requests: DataFrame) -> DataFrame:
    """One row per span of a decoded record, plus one row per dead-lettered record.

    Dead-letter rows have null span fields, a non-null ``decode_error`` and the
    record's ``value``.
    Counting both kinds from this single table decodes each payload once.
    """
    spans = F.flatten(
        F.transform(
            F.col("resource_spans"),
            lambda r: F.flatten(F.transform(r["scope_spans"], lambda s: s["spans"])),
        )
    )
    span_type = requests.schema["resource_spans"].dataType.elementType["scope_spans"].dataType.elementType[
        "spans"
    ].dataType.elementType
    items = F.when(F.col("decode_error").isNull(), spans).otherwise(F.array(F.lit(None).cast(span_type)))
    rows = requests.select(
        "topic", "partition", "offset", "arrival_ts", "value", "decode_error", F.explode(items).alias("_span")
    )
    return rows.select("partition", "offset", "arrival_ts", "_span.*", "topic", "value", "decode_error")


# ---------------------------------------------------------------- token events


def _token_event_ids(schema_versions: DataFrame) -> DataFrame:
    """Schema ids registered under a token-event subject (a fixed-size table)."""
    return (
        schema_versions.where(F.col("subject").isin(*TOKEN_EVENT_SUBJECTS))
        .select(F.col("schema_id").cast("long").alias("_registered_id"))
        .distinct()
    )


def classify_token_events(token_log: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Decode every token record and name the first failed check, if any.

    Output: key, partition, offset, arrival_ts, value, event, error_kind. A null
    value is a tombstone (event null, error_kind null). Otherwise error_kind is
    ``'magic'``, ``'schema_id'`` or ``'body'`` for a corrupt record; a corrupt
    record never reads as a tombstone.
    """
    ids = _token_event_ids(schema_versions)
    framed = token_log.select(
        "key",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
        "value",
        frame_magic_ok(F.col("value")).alias("_magic_ok"),
        frame_schema_id(F.col("value")).alias("_schema_id"),
    )
    # The registry of schemas has a fixed, small size: broadcasting it is safe.
    with_ids = framed.join(
        F.broadcast(ids), framed["_schema_id"] == ids["_registered_id"], "left"
    )
    decoded = with_ids.withColumn("_body", decode_token_body(F.col("value")))
    error = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(~F.col("_magic_ok"), F.lit("magic"))
        .when(F.col("_registered_id").isNull(), F.lit("schema_id"))
        .when(~F.coalesce(F.col("_body.body_ok"), F.lit(False)), F.lit("body"))
    )
    return decoded.select(
        "key",
        "partition",
        "offset",
        "arrival_ts",
        "value",
        F.when(error.isNull(), F.col("_body.event")).alias("event"),
        error.alias("error_kind"),
    )


def decode_token_events(classified: DataFrame) -> DataFrame:
    """Typed token events: tombstones (null event) and records that decode."""
    return classified.where(F.col("error_kind").isNull()).select(
        "key", "partition", "offset", "arrival_ts", "event"
    )


def corrupt_token_events(classified: DataFrame) -> DataFrame:
    """Dead-letter rows for token records whose value does not decode."""
    return classified.where(F.col("error_kind").isNotNull()).select(
        "key", "partition", "offset", "arrival_ts", "value", "error_kind"
    )
