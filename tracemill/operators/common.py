"""Helpers for cutting lineage at small, reused intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracemill.session import work_path

# Bytes that a writing task holds back before it puts them on disk; a quarter of the usual size,
# since tables of whole texts or encoded records are written by all cores at once.
ROW_GROUP_BYTES = 32 << 20


def snapshot(df: DataFrame, name: str = "snapshot") -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read it back.

    Used for small tables that are both counted (to bound a broadcast) and
    joined, such as the token registry: their plan runs exactly once, a lost
    executor rereads the table instead of recomputing it from the logs, and the
    read-back relation reports its real size to the planner.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
