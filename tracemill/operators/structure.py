"""What accepted spans tell about the monitored landscapes: traces, calls and code structure.

All functions take canonical spans without repeats. Spans are summed up per
trace and parent before they are joined, so agents that send one ID for many
spans never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRACE = ["landscape_token", "trace_id"]


def trace_completeness(spans: DataFrame, rejected_ids: DataFrame) -> DataFrame:
    """Per trace: spans, roots, spans without their parent, and parents that validation removed.

    ``rejected_ids`` holds ``trace_id`` and ``span_id`` of rejected spans in
    canonical form; null IDs are nobody's parent.
    """
    by_parent = spans.groupBy(*TRACE, "parent_span_id").agg(
        F.count("*").alias("n"), F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    )
    accepted = spans.select(*TRACE, F.col("span_id").alias("parent_span_id")).distinct().withColumn("accepted", F.lit(True))
    rejected = rejected_ids.select("trace_id", F.col("span_id").alias("parent_span_id")).distinct().withColumn("rejected", F.lit(True))
    root = F.col("parent_span_id") == ""
    orphan = ~root & F.col("accepted").isNull()

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        by_parent.join(accepted, [*TRACE, "parent_span_id"], "left")
        .join(rejected, ["trace_id", "parent_span_id"], "left")
        .groupBy(*TRACE)
        .agg(
            F.sum("n").alias("spans"), total(root).alias("roots"), total(orphan).alias("orphans"),
            total(orphan & F.col("rejected").isNotNull()).alias("rejected_parents"),
            F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        )
    )


def operation_calls(spans: DataFrame) -> DataFrame:
    """Which operation calls which other, how often, and how long the calls take in all."""
    callers = spans.select(
        *TRACE, F.col("span_id").alias("parent_span_id"),
        F.col("app_name").alias("caller_app"), F.col("operation_fqn").alias("caller_operation"),
    ).distinct()
    calls = (
        spans.where("parent_span_id != ''")
        .groupBy(*TRACE, "parent_span_id", F.col("app_name").alias("callee_app"), F.col("operation_fqn").alias("callee_operation"))
        .agg(F.count("*").alias("n"), F.sum(F.col("end_ms") - F.col("start_ms")).alias("ms"))
    )
    return (
        calls.join(callers, [*TRACE, "parent_span_id"])
        .groupBy("landscape_token", "caller_app", "caller_operation", "callee_app", "callee_operation")
        .agg(F.sum("n").alias("calls"), F.sum("ms").alias("total_duration_ms"))
    )


def landscape_structure(spans: DataFrame) -> DataFrame:
    """Hosts, application instances, packages, classes and methods of each landscape, with their use.

    An operation name is split at its last two dots.
    """
    name = F.col("operation_fqn")
    method = F.substring_index(name, ".", -1)
    owner = F.substring_index(F.substring_index(name, ".", -2), ".", 1)
    package = F.left(name, F.char_length(name) - F.char_length(owner) - F.char_length(method) - 2)
    return spans.groupBy(
        "landscape_token", "host_name", "host_ip", "app_name", "app_instance_id", "app_language",
        package.alias("package_name"), owner.alias("class_name"), method.alias("method_name"),
    ).agg(F.count("*").alias("spans"), F.min("start_ms").alias("first_start_ms"), F.max("start_ms").alias("last_start_ms"))
