"""Access to a folder holding the flow's input tables, one Parquet file or folder each."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracemill.sources.logs import (
    read_payloads,
    read_schema_versions,
    read_span_rows,
    read_token_log,
)


@dataclass(frozen=True)
class Tables:
    """The input tables below ``root``: otlp_payloads, span_rows, token_events, schema_versions."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def payloads(self, stream: bool = False) -> DataFrame:
        return read_payloads(self.spark, self.path("otlp_payloads"), stream=stream)

    def span_rows(self, stream: bool = False) -> DataFrame:
        return read_span_rows(self.spark, self.path("span_rows"), stream=stream)

    def token_log(self, stream: bool = False) -> DataFrame:
        return read_token_log(self.spark, self.path("token_events"), stream=stream)

    def schema_versions(self) -> DataFrame:
        return read_schema_versions(self.spark, self.path("schema_versions"))
