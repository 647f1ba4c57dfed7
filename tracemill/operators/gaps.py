"""When each tenant's agents delivered spans, and when they fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.operators.spans import extract_attributes, fill_defaults

DEFAULT_SILENCE = 3600  # seconds
STRETCH = ["active_from", "active_to", "spans"]


def _slot(time: Column, silence: int) -> Column:
    return F.floor(F.unix_micros(time) / (silence * 1_000_000))


def _joined(parts: DataFrame, silence: int) -> DataFrame:
    """Join stretches of a tenant that lie at most ``silence`` seconds apart.

    Stretches that begin in one slot of that length belong together, so they are
    summed up first and a tenant's rows in the window are bounded by its slots.
    """
    parts = parts.groupBy("landscape_token", _slot(F.col("active_from"), silence).alias("slot")).agg(
        F.min("active_from").alias("active_from"), F.max("active_to").alias("active_to"), F.sum("spans").alias("spans")
    )
    order = Window.partitionBy("landscape_token").orderBy("active_from")
    so_far = F.max("active_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("active_from") - F.unix_micros(so_far) > silence * 1_000_000
    numbered = parts.withColumn("new", F.coalesce(apart, F.lit(False)).cast("long")).withColumn("stretch", F.sum("new").over(order))
    return numbered.groupBy("landscape_token", "stretch").agg(
        F.min("active_from").alias("active_from"), F.max("active_to").alias("active_to"), F.sum("spans").alias("spans")
    ).drop("stretch")


def active_stretches(spans: DataFrame, silence: int = DEFAULT_SILENCE) -> DataFrame:
    """``landscape_token, active_from, active_to, spans``: runs of arrivals without more than ``silence`` seconds between.

    All span rows count, whatever becomes of them; tokens are filled as in validation.
    """
    filled = fill_defaults(extract_attributes(spans)).select("landscape_token", "arrival_ts")
    slots = filled.groupBy("landscape_token", _slot(F.col("arrival_ts"), silence).alias("slot")).agg(
        F.min("arrival_ts").alias("active_from"), F.max("arrival_ts").alias("active_to"), F.count("*").alias("spans")
    )
    return _joined(slots.drop("slot"), silence)


def delivery_gaps(stretches: DataFrame, silence: int = DEFAULT_SILENCE) -> DataFrame:
    """Stretches of any number of batches put together, each with ``silent_until``, the start of the next one."""
    order = Window.partitionBy("landscape_token").orderBy("active_from")
    joined = _joined(stretches, silence).withColumn("silent_until", F.lead("active_from").over(order))
    return joined.select("landscape_token", *STRETCH, "silent_until")
