"""Figures about accepted spans over time: load, durations and traces that span days.

All functions take canonical spans. Durations and traces are summed up in stored
tables of sketches, small summaries that can be merged, so questions about
any range of time are answered without reading the spans again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND_MS, HOUR_MS, DAY_MS = 1_000, 3_600_000, 86_400_000
APPLICATION = ["landscape_token", "app_name"]
OPERATION = [*APPLICATION, "operation_fqn"]
KLL_SIZE = 800  # ranks are off by less than half a percent, far within the two that are promised
THETA_LOG_SIZE = 14  # estimates are off by less than a percent as a rule
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def _digest(columns: list[str]) -> Column:
    """SHA-256 digest of a row's text columns.

    Each value stands behind its length in bytes, and nulls have a mark of their
    own, so different rows never give the same text.
    """
    values = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*values), 256))


def _joined_up(parts: DataFrame, *keys: str, by: str) -> DataFrame:
    """One row per ``keys`` from the parts of its time, which follow each other in the order of ``by``.

    ``n`` is by how much the number of running spans changes in a part. ``top`` is the
    greatest number in it, counted from the part's start, with its negated time.
    """
    before = F.sum("n").over(Window.partitionBy(*keys).orderBy(by)) - F.col("n")
    top = F.struct((before + F.col("top.running")).alias("running"), F.col("top.ms").alias("ms"))
    return parts.withColumn("top", top).groupBy(*keys).agg(F.sum("n").alias("n"), F.max("top").alias("top"))


def peak_parallel_spans(spans: DataFrame) -> DataFrame:
    """Greatest number of spans of each application that ran in one millisecond, and the first such one.

    Equal spans count once. A span runs from ``start_ms`` to ``end_ms``, both included;
    one that ends before it starts never runs. Columns that only tell spans apart are
    shuffled as a digest, and spans with the same start and end go on as one row. That
    row is sent whole to the second in which it starts and to the one in which it is
    over, mostly the same, and becomes two changes there. Seconds are joined up to hours
    and hours to the whole time, so a dominant application is spread over its seconds.
    """

    def second(ms: Column) -> Column:
        return F.floor(ms / SECOND_MS)

    times = [*APPLICATION, "start_ms", "end_ms"]
    others = _digest([c for c in spans.columns if c not in times]).alias("others")
    runs = spans.where("end_ms >= start_ms").select(*times, others).groupBy(*times).agg(F.count_distinct("others").alias("spans"))
    start, over = F.col("start_ms"), F.col("end_ms") + 1
    runs = runs.withColumn("second", F.explode(F.array_distinct(F.array(second(start), second(over))))).repartition(*APPLICATION, "second")
    both = F.array(*(F.struct(ms.alias("ms"), n.alias("n")) for ms, n in ((start, F.col("spans")), (over, -F.col("spans")))))
    changes = runs.select(*APPLICATION, "second", F.inline(both)).where(second(F.col("ms")) == F.col("second"))
    # Changes of one millisecond are peers in the window, so each of them sees the number after all of them.
    changes = changes.withColumn("top", F.struct(F.col("n").alias("running"), (-F.col("ms")).alias("ms")))
    seconds = _joined_up(changes, *APPLICATION, "second", by="ms").withColumn("hour", F.floor(F.col("second") * SECOND_MS / HOUR_MS))
    whole = _joined_up(_joined_up(seconds, *APPLICATION, "hour", by="second"), *APPLICATION, by="hour")
    return whole.select(*APPLICATION, F.col("top.running").alias("peak"), (-F.col("top.ms")).alias("peak_ms"))


def hourly_durations(spans: DataFrame) -> DataFrame:
    """Number and sketch of the durations of each operation and hour of ``start_ms``."""
    hour = F.floor(F.col("start_ms") / HOUR_MS).alias("hour")
    durations = F.kll_sketch_agg_bigint(F.col("end_ms") - F.col("start_ms"), F.lit(KLL_SIZE))
    return spans.groupBy(*OPERATION, hour).agg(F.count("*").alias("spans"), durations.alias("durations"))


def operation_latency(hourly: DataFrame, from_ms: int | None = None, to_ms: int | None = None) -> DataFrame:
    """Number of spans and quantiles of the durations of each operation in a range of hours.

    ``from_ms`` and ``to_ms`` are whole hours, the end excluded; None leaves that side open.
    """
    for bound in (from_ms, to_ms):
        if bound is not None and bound % HOUR_MS:
            raise ValueError(f"{bound} is no whole hour")
    if from_ms is not None:
        hourly = hourly.where(F.col("hour") >= from_ms // HOUR_MS)
    if to_ms is not None:
        hourly = hourly.where(F.col("hour") < to_ms // HOUR_MS)
    merged = hourly.groupBy(*OPERATION).agg(F.sum("spans").alias("spans"), F.kll_merge_agg_bigint("durations").alias("durations"))
    quantiles = (F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).alias(name) for name, q in QUANTILES.items())
    return merged.select(*OPERATION, "spans", *quantiles)


def daily_traces(spans: DataFrame) -> DataFrame:
    """Sketch of the traces of each tenant and day on which one of their spans started."""
    day = F.floor(F.col("start_ms") / DAY_MS).cast("int").alias("day")
    return spans.groupBy("landscape_token", day).agg(F.theta_sketch_agg("trace_id", F.lit(THETA_LOG_SIZE)).alias("traces"))


def trace_carryover(daily: DataFrame) -> DataFrame:
    """About how many traces each tenant had on each day, and how many of them on the day before, too."""
    before = daily.select("landscape_token", (F.col("day") + 1).alias("day"), F.col("traces").alias("earlier"))

    def number(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch)

    return daily.join(before, ["landscape_token", "day"], "left").select(
        "landscape_token", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day"), number(F.col("traces")).alias("traces"),
        F.coalesce(number(F.theta_intersection("traces", "earlier")), F.lit(0)).cast("long").alias("continued"),
    )
