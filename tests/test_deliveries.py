"""Delivery gaps and first deliveries: batch, stream and restarts against plain Python."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import model
from compare import normalize, rows_of_spark
from test_model import _payload_spans
from tracemill.operators import gaps
from tracemill.operators.auth import prepare_lookup
from tracemill.operators.tokens import token_registry
from tracemill.plans import jobs
from tracemill.plans.flows import filtered_token_log
from tracemill.plans.tables import Tables
from tracemill.sources.logs import read_payloads, read_span_rows
from tracemill.streaming import deliveries
from tracemill.streaming import flows as streams


def files_of(table: pa.Table, folder: str, parts: int) -> list[str]:
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    paths = [os.path.join(folder, f"part-{i}.parquet") for i in range(parts)]
    for i, path in enumerate(paths):
        pq.write_table(table.slice(i * size, size), path)
    return paths


def run_with_restarts(files: list[str], incoming: str, start) -> None:
    """Let a stream see two files, stop it, and let it go on with the others."""
    os.makedirs(incoming)
    for batch in (files[:2], files[2:], []):
        for f in batch:
            os.rename(f, os.path.join(incoming, os.path.basename(f)))
        start().awaitTermination()


def expected_stretches(tables: str, silence: int) -> list[tuple]:
    arrivals: dict[str, list] = {}
    for row in model.read_rows(f"{tables}/span_rows.parquet"):
        arrivals.setdefault(model.span_fields(row)["token"], []).append(model.utc(row["arrival_ts"]))
    out = []
    for token, times in arrivals.items():
        runs: list[list] = []
        for time in sorted(times):
            if runs and (time - runs[-1][-1]).total_seconds() <= silence:
                runs[-1].append(time)
            else:
                runs.append([time])
        out += [(token, r[0], r[-1], len(r), n[0] if n else None) for r, n in zip(runs, [*runs[1:], None])]
    return sorted(map(normalize, out), key=repr)


@pytest.mark.parametrize("silence", [3600, 7])
def test_gaps_in_batch(spark, small_tables, silence):
    spans = Tables(spark, small_tables).span_rows()
    assert rows_of_spark(gaps.delivery_gaps(gaps.active_stretches(spans, silence), silence)) == expected_stretches(small_tables, silence)


def test_gap_stream_joins_late_rows_after_restart(spark, small_tables, scratch):
    table = pq.read_table(f"{small_tables}/span_rows.parquet")
    table = table.take(pa.array([i for k in range(7) for i in range(k, table.num_rows, 7)]))  # rows of all times in each file
    files, incoming = files_of(table, os.path.join(scratch, "staged"), 3), os.path.join(scratch, "incoming")
    run_with_restarts(files, incoming, lambda: streams.start_gap_stream(
        read_span_rows(spark, incoming, stream=True), f"{scratch}/out", f"{scratch}/ckpt", trigger="available_now"
    ))
    assert rows_of_spark(streams.read_stream_gaps(spark, f"{scratch}/out")) == expected_stretches(small_tables, 3600)


def test_first_deliveries_survive_restarts(spark, small_tables, scratch):
    remember, registry = 20_000, model.registry(model.decoded_token_events(small_tables)[0])
    arrivals: dict[tuple, set] = {}
    table = pq.read_table(f"{small_tables}/otlp_payloads.parquet")
    late = table.set_column(table.schema.get_field_index("timestamp"), "timestamp", pa.array(
        [t + (i % 5 + 1) * (remember // 3) * 10**6 for i, t in enumerate(table["timestamp"].cast("int64").to_pylist())], pa.int64()
    ).cast(table.schema.field("timestamp").type))
    table = pa.concat_tables([table, late]).sort_by("timestamp")  # made up: every record is sent again later
    pq.write_table(table, f"{scratch}/otlp_payloads.parquet")
    for row in _payload_spans(scratch)[0]:
        fields = model.span_fields(row)
        if model.reject_reason(fields, registry) is None:
            arrivals.setdefault(model.canonical(fields), set()).add(model.utc(row["arrival_ts"]))
    want = []
    for span, times in arrivals.items():
        times = sorted(times)
        want += [normalize((*span, t)) for p, t in zip([None, *times], times) if p is None or (t - p).total_seconds() > remember]
    assert len(arrivals) < len(want) < sum(map(len, arrivals.values()))

    t = Tables(spark, small_tables)
    lookup = prepare_lookup(registry=token_registry(filtered_token_log(t.token_log(), t.schema_versions())))
    files, incoming = files_of(table, os.path.join(scratch, "staged"), 4), os.path.join(scratch, "incoming")
    run_with_restarts(files, incoming, lambda: deliveries.start_first_delivery_stream(
        read_payloads(spark, incoming, stream=True, options={"maxFilesPerTrigger": "1"}), lookup, f"{scratch}/out", f"{scratch}/ckpt", remember, "available_now"
    ))
    assert rows_of_spark(deliveries.read_first_deliveries(spark, f"{scratch}/out")) == sorted(want, key=repr)


def test_each_accepted_span_is_delivered(spark, small_tables):
    found = jobs.stream_first_deliveries(spark, small_tables).drop("arrival_ts").distinct()
    assert rows_of_spark(found) == rows_of_spark(jobs.ingest_spans(spark, small_tables).distinct())


def test_spans_that_share_a_state_key_stay_apart(spark, small_tables, monkeypatch):
    monkeypatch.setattr(deliveries, "STATE_KEYS", 1)
    found = jobs.stream_first_deliveries(spark, small_tables).drop("arrival_ts").distinct()
    assert rows_of_spark(found) == rows_of_spark(jobs.ingest_spans(spark, small_tables).distinct())
