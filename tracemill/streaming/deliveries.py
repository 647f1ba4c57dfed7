"""The first delivery of each accepted span, while agents resend.

Equal spans meet in keyed state, which holds one arrival time for the digest of each
span and forgets it after a time limit. Spark keeps the state in the stream's
checkpoint, so its size follows the spans of that time and not the whole log. Each
key stands for many digests, since Spark's work for a key takes far longer than
looking up a span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from tracemill.operators.auth import CredentialLookup
from tracemill.plans.flows import accepted_arrivals
from tracemill.schemas import CANONICAL_COLUMNS, CANONICAL_SPAN
from tracemill.streaming.commits import attempt_path, commit, new_attempt, read_committed
from tracemill.streaming.flows import DEFAULT_TRIGGER_INTERVAL, start

DEFAULT_REMEMBER = 86_400  # seconds
STATE_KEYS = 1 << 14  # digests are dealt over these; a stream's checkpoint keeps them as they are
DIGEST_BYTES = 32
FIRST = StructType([*CANONICAL_SPAN.fields, StructField("arrival_us", LongType())])


def first_deliveries(spans: DataFrame, remember: int = DEFAULT_REMEMBER) -> DataFrame:
    """Rows of a stream of ``accepted_arrivals`` that no equal span preceded by at most ``remember`` seconds.

    A repeat renews the memory. Equal spans of one arrival time count as one. Rows
    may come late by up to ``remember`` compared with the latest arrival of earlier
    batches; later ones are lost, since their memory may be gone.
    """
    limit = remember * 1_000_000

    def judge(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        digests, times = state.getOption or (b"", b"")
        digests = [bytes(digests[i : i + DIGEST_BYTES]) for i in range(0, len(digests), DIGEST_BYTES)]
        seen = dict(zip(digests, np.frombuffer(times, "<i8").tolist(), strict=True))
        rows = pd.concat(batches).sort_values("arrival_us")
        first = []
        for digest, time in zip(map(bytes, rows["digest"]), rows["arrival_us"].tolist(), strict=True):
            last = seen.get(digest)
            first.append(last is None or time - last > limit)
            seen[digest] = time if last is None else max(last, time)
        watermark = state.getCurrentWatermarkMs() * 1000
        seen = {digest: last for digest, last in seen.items() if last + limit >= watermark}
        state.update((b"".join(seen), np.array(list(seen.values()), "<i8").tobytes()))
        state.setTimeoutTimestamp(max(max(seen.values(), default=0) + limit, watermark) // 1000 + 1)
        yield rows.loc[np.array(first), [*CANONICAL_COLUMNS, "arrival_us"]]

    digest = F.unhex(F.sha2(F.to_json(F.struct(*CANONICAL_COLUMNS)), 256))
    keyed = spans.withWatermark("arrival_ts", f"{remember} seconds").select(
        *CANONICAL_COLUMNS, "arrival_ts", F.unix_micros("arrival_ts").alias("arrival_us"), digest.alias("digest")
    )
    keyed = keyed.withColumn("key", F.pmod(F.xxhash64("digest"), F.lit(STATE_KEYS)))
    found = keyed.groupBy("key").applyInPandasWithState(judge, FIRST, "digests binary, times binary", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select(*CANONICAL_COLUMNS, F.timestamp_micros("arrival_us").alias("arrival_ts"))


def start_first_delivery_stream(
    payloads: DataFrame,
    lookup: CredentialLookup,
    out_dir: str,
    checkpoint: str,
    remember: int = DEFAULT_REMEMBER,
    trigger: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Write the first deliveries of a streaming trace log to ``spans`` below ``out_dir``."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        batch.write.mode("append").parquet(attempt_path(out_dir, "spans", batch_id, attempt))
        commit(batch.sparkSession, out_dir, batch_id, attempt)

    return start(first_deliveries(accepted_arrivals(payloads, lookup), remember), run_batch, checkpoint, trigger)


def read_first_deliveries(spark, out_dir: str) -> DataFrame:
    """What ``start_first_delivery_stream`` has written: canonical spans with ``arrival_ts``."""
    return read_committed(spark, out_dir, "spans").select(*CANONICAL_COLUMNS, "arrival_ts")
