"""Registry-dependent jobs against the plain-Python model of the rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

import model
from compare import normalize, rows_of_spark
from conftest import data_root
from tracemill.plans import jobs

INSTANT = dt.datetime(2026, 3, 5)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = data_root()
    for candidate in (os.path.join(root, request.param), os.path.join(os.path.dirname(root.rstrip("/")), request.param)):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip(f"no {request.param} folder")


def _events(tables):
    return model.decoded_token_events(tables)


def _rows(events):
    return sorted((normalize((e["key"], e["partition"], e["offset"], e["arrival_ts"], e["event"])) for e in events), key=repr)


def test_decode_token_events(spark, tables):
    good, _ = _events(tables)
    assert rows_of_spark(jobs.decode_token_events(spark, tables)) == _rows(good)


def test_corrupt_token_events(spark, tables):
    _, corrupt = _events(tables)
    got = rows_of_spark(jobs.corrupt_token_events(spark, tables).select("key", "partition", "offset", "error_kind"))
    want = sorted(((c["key"], c["partition"], c["offset"], c["error_kind"]) for c in corrupt), key=repr)
    assert got == want


def test_filter_and_ignored_cover_decoded(spark, tables):
    good, _ = _events(tables)
    kept = rows_of_spark(jobs.filter_token_events(spark, tables))
    ignored = rows_of_spark(jobs.ignored_token_events(spark, tables))
    assert kept == _rows(model.filtered(good))
    assert sorted(kept + ignored, key=repr) == _rows(good)


def _registry_rows(reg):
    out = []
    for k, e in reg.items():
        ev = e["event"]
        t = ev["token"]
        out.append((k, ev["type"], t["value"], t["owner_id"], t["secret"], t["created"], t["alias"],
                    ev["cloned_token"], e["partition"], e["offset"], e["arrival_ts"]))
    return sorted(out, key=repr)


def test_token_registry(spark, tables):
    good, _ = _events(tables)
    assert rows_of_spark(jobs.token_registry(spark, tables)) == _registry_rows(model.registry(good))


def test_token_registry_asof_and_merge(spark, tables):
    good, _ = _events(tables)
    asof = rows_of_spark(jobs.token_registry_asof(spark, tables, "2026-03-05T00:00:00Z"))
    assert asof == _registry_rows(model.registry(good, INSTANT))
    merged = rows_of_spark(jobs.merge_token_registry(spark, tables, "2026-03-05T00:00:00Z"))
    assert merged == _registry_rows(model.registry(good))


def test_stream_token_registry(spark, tables):
    good, _ = _events(tables)
    assert rows_of_spark(jobs.stream_token_registry(spark, tables)) == _registry_rows(model.registry(good))


def test_validity_intervals_agree_with_asof(spark, tables):
    good, _ = _events(tables)
    intervals = jobs.token_validity_intervals(spark, tables).collect()
    instants = sorted({e["arrival_ts"] for e in good} | {INSTANT})
    for at in instants:
        reg = model.registry(good, at)
        live = {
            r["key"]: (r["value"], r["secret"])
            for r in intervals
            if r["valid_from"] <= at and (r["valid_to"] is None or at < r["valid_to"])
        }
        assert live == {k: (e["event"]["token"]["value"], e["event"]["token"]["secret"]) for k, e in reg.items()}


def _spans(tables):
    return model.read_rows(f"{tables}/span_rows.parquet")


def test_checked_spans_reasons(spark, tables):
    good, _ = _events(tables)
    reg = model.registry(good)
    want = Counter(model.reject_reason(model.span_fields(r), reg) for r in _spans(tables))
    got = Counter(r["reject_reason"] for r in jobs.checked_spans(spark, tables).collect())
    assert got == want
    counts = jobs.ingest_counts(spark, tables).first()
    assert counts["received"] == sum(want.values())
    assert counts["invalid"] == sum(v for k, v in want.items() if k is not None)
    assert counts["valid"] + counts["invalid"] == counts["received"]
    by_reason = {r["reject_reason"]: r["spans"] for r in jobs.reject_counts_by_reason(spark, tables).collect()}
    assert by_reason == {k: v for k, v in want.items() if k is not None}


def test_ingest_span_rows_canonical(spark, tables):
    good, _ = _events(tables)
    reg = model.registry(good)
    want = sorted(
        (model.canonical(f) for f in map(model.span_fields, _spans(tables)) if model.reject_reason(f, reg) is None),
        key=repr,
    )
    assert rows_of_spark(jobs.ingest_span_rows(spark, tables)) == want
    assert rows_of_spark(jobs.write_spans(spark, tables)) == want
    keyed = jobs.key_by_token(spark, tables).collect()
    assert all(r["key"] == r["landscape_token"] for r in keyed) and len(keyed) == len(want)


def test_counts_by_token_and_interval(spark, tables):
    good, _ = _events(tables)
    reg = model.registry(good)
    by_token: Counter = Counter()
    by_window: Counter = Counter()
    for r in _spans(tables):
        f = model.span_fields(r)
        bad = model.reject_reason(f, reg) is not None
        by_token[(f["token"], bad)] += 1
        ts = model.utc(r["arrival_ts"])
        micros = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        start = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros - micros % 20_000_000)
        by_window[(start, bad)] += 1
    for row in jobs.ingest_counts_by_token(spark, tables).collect():
        assert row["invalid"] == by_token[(row["landscape_token"], True)]
        assert row["valid"] == by_token[(row["landscape_token"], False)]
    windows = jobs.ingest_counts_by_interval(spark, tables).collect()
    assert sum(r["received"] for r in windows) == sum(by_window.values())
    for row in windows:
        assert row["invalid"] == by_window[(row["window_start"], True)]
        assert row["valid"] == by_window[(row["window_start"], False)]
    streamed = sorted(tuple(r) for r in jobs.stream_ingest_counts_by_interval(spark, tables).collect())
    assert streamed == sorted(tuple(r) for r in windows)


def _span_key(r):
    return normalize((r["partition"], r["offset"], r["span_id"], r["trace_id"], r["name"], r["start_ns"]))


def test_authorization_variants(spark, tables):
    good, _ = _events(tables)
    reg = model.registry(good)
    spans = _spans(tables)
    fields = [model.span_fields(r) for r in spans]
    auth = Counter(
        _span_key(r) for r, f in zip(spans, fields)
        if not model.blank(f["token"]) and not model.blank(f["secret"]) and model.authorized(f["token"], f["secret"], reg)
    )
    known = Counter(
        _span_key(r) for r, f in zip(spans, fields)
        if f["token"] in reg and reg[f["token"]]["event"]["token"]["value"] == f["token"]
    )
    assert Counter(_span_key(r) for r in jobs.authorized_spans(spark, tables).collect()) == auth
    assert Counter(_span_key(r) for r in jobs.known_token_spans(spark, tables).collect()) == known
    unknown = jobs.unknown_token_spans(spark, tables).count()
    assert unknown + sum(known.values()) == len(spans)


def test_authorized_spans_asof(spark, tables):
    good, _ = _events(tables)
    spans = _spans(tables)
    want = Counter()
    cache = {}
    for r in spans:
        f = model.span_fields(r)
        if model.blank(f["token"]) or model.blank(f["secret"]):
            continue
        at = model.utc(r["arrival_ts"])
        if at not in cache:
            cache[at] = model.registry(good, at)
        if model.authorized(f["token"], f["secret"], cache[at]):
            want[_span_key(r)] += 1
    got = Counter(_span_key(r) for r in jobs.authorized_spans_asof(spark, tables).collect())
    assert got == want


def test_rejected_and_valid_cover_input(spark, tables):
    valid = jobs.valid_spans(spark, tables).count()
    rejected = jobs.rejected_spans(spark, tables)
    assert "attributes" not in rejected.columns and "secret" not in rejected.columns
    assert valid + rejected.count() == len(_spans(tables))


def test_own_counts_agree_with_the_others(spark, tables):
    per_token = {r["landscape_token"]: tuple(r)[1:] for r in jobs.ingest_counts_by_token(spark, tables).collect()}
    summed: dict = {}
    for r in jobs.ingest_counts_by_token_interval(spark, tables).collect():
        acc = summed.setdefault(r["landscape_token"], [0, 0, 0])
        for i, c in enumerate(("received", "valid", "invalid")):
            acc[i] += r[c]
    assert {k: tuple(v) for k, v in summed.items()} == per_token
    _, corrupt = _events(tables)
    letters = {(r["source"], r["error_kind"]): r["records"] for r in jobs.dead_letter_counts(spark, tables).collect()}
    token_letters = {k: v for (src, k), v in letters.items() if src == "token_events"}
    assert token_letters == dict(Counter(c["error_kind"] for c in corrupt))
    payload_total = sum(v for (src, _), v in letters.items() if src == "otlp_payloads")
    assert payload_total == jobs.corrupt_payloads(spark, tables).count()


def _payload_spans(tables):
    """Spans of the decodable trace records, decoded here with the protobuf runtime."""
    from google.protobuf.message import DecodeError

    from tracemill.sources.otlp import request_class

    cls = request_class()
    rows, dead = [], 0
    for rec in model.read_rows(f"{tables}/otlp_payloads.parquet"):
        if rec["value"] is None:
            dead += 1
            continue
        req = cls()
        try:
            req.ParseFromString(rec["value"])
        except DecodeError:
            dead += 1
            continue
        for rs in req.resource_spans:
            for ss in rs.scope_spans:
                for sp in ss.spans:
                    attrs = []
                    for kv in sp.attributes:
                        arm = kv.value.WhichOneof("value")
                        attrs.append({"key": kv.key, "value": {"string_value": kv.value.string_value if arm == "string_value" else None}})
                    rows.append({
                        "partition": rec["partition"], "offset": rec["offset"], "arrival_ts": rec["timestamp"],
                        "trace_id": sp.trace_id, "span_id": sp.span_id, "parent_span_id": sp.parent_span_id,
                        "name": sp.name, "start_ns": sp.start_time_unix_nano, "end_ns": sp.end_time_unix_nano,
                        "attributes": attrs,
                    })
    return rows, dead


def test_payload_flow_against_model(spark, tables):
    good, _ = _events(tables)
    reg = model.registry(good)
    spans, dead = _payload_spans(tables)
    want = sorted(
        (model.canonical(f) for f in map(model.span_fields, spans) if model.reject_reason(f, reg) is None), key=repr
    )
    assert rows_of_spark(jobs.ingest_spans(spark, tables)) == want
    counts = jobs.payload_ingest_counts(spark, tables).first()
    assert counts["received"] == len(spans) and counts["valid"] == len(want) and counts["dead_letters"] == dead
    assert jobs.flatten_spans(spark, tables).count() == len(spans)


def test_replay_against_model(spark, tables):
    good, _ = _events(tables)
    spans, _ = _payload_spans(tables)
    cache: dict = {}
    want = []
    for row in spans:
        at = model.utc(row["arrival_ts"])
        if at not in cache:
            cache[at] = model.registry(good, at)
        f = model.span_fields(row)
        if model.reject_reason(f, cache[at]) is None:
            want.append(model.canonical(f))
    assert rows_of_spark(jobs.replay_ingest_spans_asof(spark, tables)) == sorted(want, key=repr)


def test_encoders_round_trip(spark, tables):
    from tracemill.sources.avro import _read_long, _read_string, read_token_event

    def read_span(value):
        pos, out = 5, []
        for kind in ["s"] * 6 + ["l", "l"] + ["s"] * 10:
            v, pos = (_read_long if kind == "l" else _read_string)(value, pos)
            out.append(v)
        return tuple(out)

    spans = [read_span(bytes(r["value"])) for r in jobs.encode_spans(spark, tables).collect()]
    assert sorted(spans, key=repr) == rows_of_spark(jobs.ingest_span_rows(spark, tables))
    events = []
    for r in jobs.encode_token_events(spark, tables).collect():
        event = None if r["value"] is None else read_token_event(bytes(r["value"])[5:])
        key = None if r["key"] is None else bytes(r["key"]).decode()
        events.append(normalize((key, r["partition"], r["offset"], event)))
    want = [normalize((e["key"], e["partition"], e["offset"], e["event"])) for e in model.filtered(_events(tables)[0])]
    assert sorted(events, key=repr) == sorted(want, key=repr)


def test_narrowed_decoder_matches_full_decode(spark, tables):
    from tracemill.config import ATTRIBUTE_KEYS
    from tracemill.operators import spans as span_ops
    from tracemill.plans.tables import Tables
    from tracemill.sources import logs

    payloads = Tables(spark, tables).payloads()
    columns = ["partition", "offset", "trace_id", "span_id", "name", "start_ns", "end_ns",
               *span_ops.RAW_ATTRIBUTE_COLUMNS]
    full = span_ops.extract_attributes(logs.flatten_spans(logs.decode_payloads(payloads))).select(*columns)
    narrow = logs.flatten_spans(logs.decode_payloads(payloads, attribute_keys=ATTRIBUTE_KEYS)).select(*columns)
    assert rows_of_spark(narrow) == rows_of_spark(full)


def test_shuffled_lookup_matches_broadcast(spark, tables):
    """Above the broadcast bound the registry joins through a shuffle, with the same result."""
    from tracemill.operators import spans as span_ops
    from tracemill.operators import validation
    from tracemill.operators.auth import with_authorization_asof
    from tracemill.operators.tokens import token_registry, token_validity_intervals
    from tracemill.plans.flows import filtered_token_log
    from tracemill.plans.tables import Tables

    t = Tables(spark, tables)
    filtered = filtered_token_log(t.token_log(), t.schema_versions())
    registry = token_registry(filtered)
    filled = span_ops.fill_defaults(span_ops.extract_attributes(t.span_rows()))
    intervals = token_validity_intervals(filtered)
    expected = rows_of_spark(validation.checked_spans(t.span_rows(), registry))
    expected_asof = rows_of_spark(with_authorization_asof(filled, intervals).select("offset", "span_id", "authorized"))
    # Also keep Spark from broadcasting the small stored side on its own.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = validation.checked_spans(t.span_rows(), registry, broadcast_max_rows=0)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert rows_of_spark(shuffled) == expected
        asof = with_authorization_asof(filled, intervals, broadcast_max_rows=0)
        assert rows_of_spark(asof.select("offset", "span_id", "authorized")) == expected_asof
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
