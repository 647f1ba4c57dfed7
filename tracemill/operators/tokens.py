"""The token registry: filtering the token log, compacting it, and its history.

The registry is the latest filtered record per key. Only ``CREATED`` records
and tombstones shape it: ``DELETED`` does not delete, ``ACCESS_REVOKED``
revokes nothing and ``CLONED`` creates nothing. The log is filtered first and
tombstones are dropped only after the latest record is picked.

Offsets order a key's records (all records of a key share a partition); ties
between copies of one record are harmless, and ties across partitions fall to
the later timestamp, then the higher partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.schemas import REGISTRY_COLUMNS


def _latest_order():
    """Order of a key's records: offset, then arrival time, then partition."""
    return F.struct(F.col("offset"), F.col("arrival_ts"), F.col("partition"))


def filter_token_events(events: DataFrame) -> DataFrame:
    """Keep tombstones and ``CREATED`` events; columns unchanged."""
    return events.where(F.col("event").isNull() | (F.col("event.type") == F.lit("CREATED")))


def ignored_token_events(events: DataFrame) -> DataFrame:
    """The decoded events the registry ignores: deletions, access changes and clones."""
    return events.where(F.col("event").isNotNull() & (F.col("event.type") != F.lit("CREATED")))


def _flat_registry(records: DataFrame) -> DataFrame:
    return records.select(
        "key",
        F.col("event.type").alias("type"),
        F.col("event.token.value").alias("value"),
        F.col("event.token.owner_id").alias("owner_id"),
        F.col("event.token.secret").alias("secret"),
        F.col("event.token.created").alias("created"),
        F.col("event.token.alias").alias("alias"),
        F.col("event.cloned_token").alias("cloned_token"),
        "partition",
        "offset",
        "arrival_ts",
    )


def latest_per_key(filtered: DataFrame) -> DataFrame:
    """The latest filtered record per non-null key, tombstones included.

    ``max_by`` is a partial aggregate, so each task first reduces its own rows
    per key; a key with a huge history costs one row per task in the shuffle.
    """
    latest = (
        filtered.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.max_by(
                F.struct("partition", "offset", "arrival_ts", "event"), _latest_order()
            ).alias("_latest")
        )
    )
    return latest.select("key", "_latest.*")


def token_registry(filtered: DataFrame) -> DataFrame:
    """Compact the filtered log into one row per live key; a tombstone deletes."""
    return live_entries(latest_per_key(filtered))


def live_entries(latest: DataFrame) -> DataFrame:
    """The registry held by ``latest_per_key`` records: those that are no tombstones."""
    return _flat_registry(latest.where(F.col("event").isNotNull())).select(*REGISTRY_COLUMNS)


def token_registry_asof(filtered: DataFrame, at: _dt.datetime | str) -> DataFrame:
    """The registry as it stood at ``at``: only records at or before that instant count."""
    return token_registry(filtered.where(F.col("arrival_ts") <= F.lit(at).cast("timestamp")))


def merge_token_registry(
    snapshot: DataFrame, filtered: DataFrame, after: _dt.datetime | str
) -> DataFrame:
    """Upsert records newer than ``after`` into a stored registry snapshot.

    Per key the newest record (greatest offset) replaces the snapshot entry, or
    removes it when it is a tombstone; keys without newer records keep theirs.
    Only keys that changed are shuffled against the snapshot.
    """
    return merge_changes(snapshot, filtered.where(F.col("arrival_ts") > F.lit(after).cast("timestamp")))


def merge_changes(snapshot: DataFrame, newer: DataFrame) -> DataFrame:
    """Upsert filtered records that all follow the snapshot into it (see ``merge_token_registry``)."""
    changes = latest_per_key(newer)
    changed = changes.select(
        F.col("key").alias("_ckey"),
        F.col("event").isNull().alias("_deleted"),
        *[F.col(c).alias(f"_new_{c}") for c in ("partition", "offset", "arrival_ts", "event")],
    )
    kept = snapshot.join(changed, snapshot["key"] == changed["_ckey"], "left_anti")
    upserts = _flat_registry(
        changed.where(~F.col("_deleted")).select(
            F.col("_ckey").alias("key"),
            *[F.col(f"_new_{c}").alias(c) for c in ("partition", "offset", "arrival_ts", "event")],
        )
    )
    return kept.select(*REGISTRY_COLUMNS).unionByName(upserts.select(*REGISTRY_COLUMNS))


# Offsets per bucket when splitting one key's history across tasks.
DEFAULT_OFFSET_BUCKET = 100_000


def _bucketed_records(filtered: DataFrame, offset_bucket: int) -> DataFrame:
    """Keyed records without copies, with the offset bucket that each falls in."""
    # Copies of one record count once; the partial aggregate keeps this cheap.
    return (
        filtered.where(F.col("key").isNotNull())
        .groupBy("key", "partition", "offset")
        .agg(F.max_by(F.struct("arrival_ts", "event"), "arrival_ts").alias("_r"))
        .select("key", "partition", "offset", "_r.*")
        .withColumn("_bucket", F.floor(F.col("offset") / F.lit(offset_bucket)))
    )


def token_churn(filtered: DataFrame, offset_bucket: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Creations, changes of the secret and tombstones per key, with first and last arrival.

    A creation right after another one with a different secret is a rotation,
    too. As in ``token_validity_intervals``, a key's history is ordered within
    buckets only, and the first record of a bucket looks up the last one before it.
    """
    order = ["offset", "arrival_ts", "partition"]
    state = F.struct(F.col("event").isNotNull().alias("created"), F.col("event.token.secret").alias("secret"))
    records = _bucketed_records(filtered, offset_bucket).withColumn("_state", state)
    within = Window.partitionBy("key", "_bucket").orderBy(*order)
    lasts = records.groupBy("key", "_bucket").agg(F.max_by("_state", F.struct(*order)).alias("_last"))
    before = lasts.select("key", "_bucket", F.lag("_last").over(Window.partitionBy("key").orderBy("_bucket")).alias("_before"))
    joined = records.withColumn("_previous", F.lag("_state").over(within)).join(before, ["key", "_bucket"], "left")
    previous, created = F.coalesce("_previous", "_before"), F.col("_state.created")
    rotated = created & previous["created"] & ~previous["secret"].eqNullSafe(F.col("_state.secret"))
    return joined.groupBy("key").agg(
        F.count_if(created).alias("creations"), F.count_if(rotated).alias("rotations"), F.count_if(~created).alias("tombstones"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"),
    )


def token_validity_intervals(filtered: DataFrame, offset_bucket: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Arrival-time interval during which each registered entry was live.

    Each ``CREATED`` record opens an interval at its timestamp; the key's next
    filtered record (``CREATED`` or tombstone) closes it. ``valid_to`` is null
    for an entry still live. A span arriving at ``A`` sees the entry with
    ``valid_from <= A < valid_to``.

    The next record is found without sorting a whole key in one task: records
    are split into (key, offset bucket) groups and ordered within them; the
    last record of a group takes the first record of the key's next non-empty
    bucket, looked up in a table with one row per bucket.
    """
    records = _bucketed_records(filtered, offset_bucket)
    order = ["offset", "arrival_ts", "partition"]
    within = Window.partitionBy("key", "_bucket").orderBy(*order)
    with_next = records.withColumn("_next_ts", F.lead("arrival_ts").over(within))

    # First record of every bucket, then the first record of the following bucket.
    firsts = records.groupBy("key", "_bucket").agg(
        F.min_by("arrival_ts", F.struct(*order)).alias("_first_ts")
    )
    following = Window.partitionBy("key").orderBy("_bucket")
    bridges = firsts.select(
        "key",
        "_bucket",
        F.lead("_first_ts").over(following).alias("_next_bucket_ts"),
    )
    joined = with_next.join(bridges, ["key", "_bucket"], "left")
    return joined.where(F.col("event").isNotNull()).select(
        "key",
        F.col("event.token.value").alias("value"),
        F.col("event.token.secret").alias("secret"),
        F.col("arrival_ts").alias("valid_from"),
        F.coalesce(F.col("_next_ts"), F.col("_next_bucket_ts")).alias("valid_to"),
        F.col("offset").alias("opened_offset"),
    )
