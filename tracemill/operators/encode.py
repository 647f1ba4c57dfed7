"""Export of spans and token events as keyed, framed Avro records.

The output has Kafka sink columns (``key``, ``value``), so it can be written to
a topic where the connector exists, or to files of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.config import TOKEN_EVENT_TYPES
from tracemill.functions.avro import encode_record, enum_ordinal, frame_header
from tracemill.schemas import CANONICAL_FIELDS


def latest_schema_id(schema_versions: DataFrame, subject: str) -> int:
    """The schema id of the newest version registered under ``subject``.

    The schema registry is a small configuration table, so this reads one value.
    """
    row = (
        schema_versions.where(F.col("subject") == subject)
        .orderBy(F.col("version").desc())
        .select("schema_id")
        .first()
    )
    if row is None:
        raise ValueError(f"no schema registered under subject {subject!r}")
    return int(row["schema_id"])


def encode_spans(spans: DataFrame, schema_id: int) -> DataFrame:
    """Encode canonical spans: key = UTF-8 token, value = framed Avro record in wire order."""
    columns = [F.col(column) for column, _, _ in CANONICAL_FIELDS]
    kinds = [dtype.typeName() for _, _, dtype in CANONICAL_FIELDS]
    return spans.select(
        F.encode(F.col("landscape_token"), "UTF-8").alias("key"),
        encode_record(columns, kinds, frame_header(schema_id)).alias("value"),
    )


def encode_token_events(events: DataFrame, schema_id: int) -> DataFrame:
    """Encode token events for a log sink; a tombstone keeps a null value."""
    e = F.col("event")
    body = encode_record(
        [
            enum_ordinal(e["type"], TOKEN_EVENT_TYPES),
            e["token"]["value"],
            e["token"]["owner_id"],
            e["token"]["secret"],
            e["token"]["created"],
            e["token"]["alias"],
            e["cloned_token"],
        ],
        ["long", "string", "string", "string", "long", "string", "string"],
        frame_header(schema_id),
    )
    return events.select(
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.when(e.isNotNull(), body).alias("value"),
        "partition",
        "offset",
    )
