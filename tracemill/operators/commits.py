"""How the operations of an application change from one deployed commit to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.config import FILLED_ATTRIBUTES
from tracemill.operators.common import snapshot
from tracemill.operators.summaries import APPLICATION

COMMIT = "git_commit_checksum"
NO_COMMIT = ["", *(default for name, _, default in FILLED_ATTRIBUTES if name == COMMIT)]
EXACT = "decimal(20,0)"  # sums of durations neither overflow nor depend on the order of spans


def commit_changes(spans: DataFrame) -> DataFrame:
    """Compare the operations of each commit with those of the commit that was first seen before it.

    ``spans`` are canonical and distinct, with their ``first_arrival``. Spans without a
    commit do not count. Spans are summed up per commit and operation first; each sum
    then counts for its own commit and as the previous one of the next, so no
    commit is joined with another.
    """
    named = spans.where(~F.col(COMMIT).isin(NO_COMMIT))
    used = snapshot(
        named.groupBy(*APPLICATION, COMMIT, "operation_fqn").agg(
            F.count(F.lit(1)).alias("n"), F.sum((F.col("end_ms") - F.col("start_ms")).cast(EXACT)).alias("ms"),
            F.min("first_arrival").alias("first_arrival"),
        ),
        "commit-operations",
    )
    in_turn = Window.partitionBy(*APPLICATION).orderBy("first", COMMIT)
    commits = used.groupBy(*APPLICATION, COMMIT).agg(F.min("first_arrival").alias("first")).select(
        *APPLICATION, COMMIT, F.lag(COMMIT).over(in_turn).alias("before"), F.lead(COMMIT).over(in_turn).alias("after")
    )

    def side(commit: str, previous: str, now: bool) -> Column:
        n, ms, none = F.col("n"), F.col("ms"), F.lit(None)
        return F.struct(
            F.col(commit).alias("commit"), F.col(previous).alias("previous"),
            (none if now else n).cast("long").alias("n0"), (n if now else none).cast("long").alias("n1"),
            (none if now else ms).cast("decimal(30,0)").alias("ms0"), (ms if now else none).cast("decimal(30,0)").alias("ms1"),
        )

    sides = used.join(commits, [*APPLICATION, COMMIT]).select(
        *APPLICATION, "operation_fqn", F.inline(F.array(side(COMMIT, "before", True), side("after", COMMIT, False)))
    )
    pairs = sides.where("commit is not null and previous is not null").groupBy(*APPLICATION, "commit", "previous", "operation_fqn")
    sums = pairs.agg(*(F.max(c).alias(c) for c in ("n0", "n1", "ms0", "ms1")))
    return sums.select(
        *APPLICATION, F.col("commit").alias(COMMIT), F.col("previous").alias("previous_checksum"), "operation_fqn",
        F.coalesce("n0", F.lit(0)).alias("previous_spans"), F.coalesce("n1", F.lit(0)).alias("spans"),
        (F.col("ms0").cast("double") / F.col("n0")).alias("previous_mean_ms"), (F.col("ms1").cast("double") / F.col("n1")).alias("mean_ms"),
    )
