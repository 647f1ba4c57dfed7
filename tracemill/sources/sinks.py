"""Append-only sinks for spans and the token changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracemill.operators.spans import cluster_by_token
from tracemill.schemas import CANONICAL_SPAN, TOKEN_EVENTS


def write_spans(spans: DataFrame, path: str) -> None:
    """Append canonical spans to the span log folder, grouped by landscape token."""
    cluster_by_token(spans).write.mode("append").parquet(path)


def read_spans(spark: SparkSession, path: str) -> DataFrame:
    """Read the span log folder back with its fixed schema."""
    return spark.read.schema(CANONICAL_SPAN).parquet(path)


def write_token_changelog(events: DataFrame, path: str) -> None:
    """Append filtered token events to the changelog; a tombstone is a null ``event``."""
    events.select(*[f.name for f in TOKEN_EVENTS.fields]).write.mode("append").parquet(path)


def read_token_changelog(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read the changelog folder (as a table or a file stream)."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(TOKEN_EVENTS).parquet(path)
