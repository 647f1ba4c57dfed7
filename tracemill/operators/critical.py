"""The chain of calls that held up the end of each trace.

Every span leads to the child that ended last, so a trace falls into chains. The
chain from its top span is found by path doubling: each span points to its
parent, and after each round to where that span pointed. Chains of thousands of
spans take about a dozen rounds, and the spans of a trace never have to meet in
one task. Spans whose parents form a circle are left over once a pointer spans
more steps than any trace has spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.operators.common import snapshot
from tracemill.operators.structure import TRACE


def _last_to_end() -> Column:
    """Least for the span that ended last; then the earliest start, then the smallest ID."""
    return F.struct((-F.col("end_ms")).alias("end"), F.col("start_ms").alias("start"), F.col("span_id").alias("span_id"))


def one_per_id(spans: DataFrame) -> DataFrame:
    """One span for each ID of a trace: the one that ended last, then the earliest, then the smallest texts."""
    rest = [(-F.col("end_ms")).alias("end"), *map(F.col, ("start_ms", "parent_span_id", "operation_fqn", "app_name"))]
    chosen = spans.groupBy(*TRACE, "span_id").agg(F.min(F.struct(*rest)).alias("s"))
    return chosen.select(*TRACE, "span_id", "s.*").withColumn("end_ms", -F.col("end")).drop("end")


def chain_steps(links: DataFrame, longest: int) -> DataFrame:
    """``TRACE``, ``span_id`` and ``step`` of all spans on a chain from a top span.

    ``links`` holds ``TRACE, span_id, up, step``: a top span has no ``up`` and step 0,
    others name the span before them and have step 1. ``longest`` is the greatest
    number of links in one trace.
    """
    done = snapshot(links.where("up is null"), "chain-tops")
    open_ = snapshot(links.where("up is not null"), "chain-links")
    reach = 1
    while reach <= longest and open_.limit(1).count():
        ahead = done.unionByName(open_).select(
            *TRACE, F.col("span_id").alias("up"), F.col("up").alias("further"), F.col("step").alias("more")
        )
        # A span whose chain ends at one that is on no chain finds nothing and goes.
        moved = open_.join(ahead, [*TRACE, "up"]).select(*TRACE, "span_id", F.col("further").alias("up"), (F.col("step") + F.col("more")).alias("step"))
        moved = snapshot(moved, "chain-round")
        done, open_, reach = done.unionByName(moved.where("up is null")), moved.where("up is not null"), 2 * reach
    return done.drop("up")


def critical_paths(spans: DataFrame) -> DataFrame:
    """One row for each step of the path that held up the end of a trace.

    ``spans`` are canonical. The path begins at a span whose parent is not in the
    trace and goes on to the child that ended last. ``own_ms`` is the duration of a
    step minus that of the next one, so it can be negative.
    """
    spans = snapshot(one_per_id(spans), "trace-spans")
    best = spans.groupBy(*TRACE, F.col("parent_span_id").alias("up")).agg(F.min(_last_to_end()).alias("child"))
    ids = spans.select(*TRACE, F.col("span_id").alias("up"), F.lit(True).alias("known"))
    best = snapshot(best.join(ids, [*TRACE, "up"], "left"), "last-children")
    inner = best.where("known")
    tops = best.where("known is null").groupBy(*TRACE).agg(F.min("child").alias("child"))
    links = inner.select(*TRACE, "child.span_id", "up", F.lit(1).cast("long").alias("step")).unionByName(
        tops.select(*TRACE, "child.span_id", F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("step"))
    )
    longest = inner.groupBy(*TRACE).count().agg(F.max("count")).first()[0] or 0
    following = inner.select(*TRACE, F.col("up").alias("span_id"), (-F.col("child.end") - F.col("child.start")).alias("next_ms"))
    steps = chain_steps(links, longest).join(spans, [*TRACE, "span_id"]).join(following, [*TRACE, "span_id"], "left")
    own = F.col("end_ms") - F.col("start_ms") - F.coalesce("next_ms", F.lit(0))
    return steps.select(*TRACE, "step", "span_id", "app_name", "operation_fqn", "start_ms", "end_ms", own.alias("own_ms"))
