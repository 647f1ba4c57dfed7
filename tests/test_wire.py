"""Byte-level tests of the payload decoder and the Avro encoders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracemill.functions.avro import encode_record
from tracemill.operators.encode import encode_spans, encode_token_events
from tracemill.schemas import CANONICAL_FIELDS, PAYLOAD_LOG, TOKEN_EVENTS, TOKEN_LOG
from tracemill.sources import logs, otlp
from tracemill.sources.avro import read_token_event
from tracemill.sources.otlp import request_class

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _request(groups):
    """Build a trace request: groups is a list of resources, each a list of scopes of span dicts."""
    cls = request_class()
    req = cls()
    for resource in groups:
        rs = req.resource_spans.add()
        kv = rs.resource.attributes.add()
        kv.key = "service.name"
        kv.value.string_value = "resource-level-app"
        for scope in resource:
            ss = rs.scope_spans.add()
            for s in scope:
                span = ss.spans.add()
                span.trace_id = s.get("trace_id", bytes(range(16)))
                span.span_id = s.get("span_id", bytes(range(8)))
                span.parent_span_id = s.get("parent", b"")
                span.name = s.get("name", "op")
                span.start_time_unix_nano = s.get("start", 1772531417086999999)
                span.end_time_unix_nano = s.get("end", 1772531419250000000)
                for key, value in s.get("attrs", []):
                    a = span.attributes.add()
                    a.key = key
                    if isinstance(value, str):
                        a.value.string_value = value
                    elif isinstance(value, bool):
                        a.value.bool_value = value
                    elif isinstance(value, int):
                        a.value.int_value = value
                    elif isinstance(value, float):
                        a.value.double_value = value
                    elif isinstance(value, list):
                        for item in value:
                            a.value.array_value.values.add().string_value = item
    return req.SerializeToString()


def _payloads(spark, values):
    rows = [(None, v, "otlp_spans", 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, PAYLOAD_LOG)


def test_flatten_two_by_two_by_two(spark):
    span = {"attrs": [("host", "h")]}
    payload = _request([[[span, span], [span, span]], [[span, span], [span, span]]])
    requests = logs.decode_payloads(_payloads(spark, [payload]))
    spans = logs.flatten_spans(requests).collect()
    assert len(spans) == 8
    assert all(s["start_ns"] == 1772531417086999999 for s in spans)
    assert all(s["offset"] == 0 for s in spans)


def test_few_payloads_are_parsed_at_once(spark, monkeypatch):
    decode = otlp._decode_batch

    def bounded(values, keys=None):
        if sum(len(v) for v in values.to_pylist() if v) > 2 << 20:
            raise MemoryError("more than 2 MB of payloads at once")
        return decode(values, keys)

    monkeypatch.setattr(otlp, "_decode_batch", bounded)
    payload = _request([[[{"name": "n" * 1000}] * 100]])
    values = [payload] * 30 + [None, b"", b"\xff"] + [payload] * 30
    requests = logs.decode_payloads(_payloads(spark, values).coalesce(1))
    assert sum(map(len, values[:30])) > 2 << 20
    assert logs.flatten_spans(requests).groupBy("offset").count().where("count = 100").count() == 60
    dead = {r["offset"]: (r["error_kind"], r["value"]) for r in logs.corrupt_payloads(requests).collect()}
    assert dead == {30: ("null_value", None), 32: ("undecodable", b"\xff")}


def test_request_written_out_as_bytes(spark):
    """A made-up request, field by field as the protocol numbers them, without the library's own descriptor."""

    def field(number: int, content: bytes) -> bytes:
        return bytes([number << 3 | 2, len(content)]) + content

    attribute = field(1, b"host") + field(2, field(1, b"web-7"))
    span = (
        field(1, b"\x0a" * 16) + field(2, b"\x0b" * 8) + field(4, b"\x0c" * 8) + field(5, b"pay") + b"\x30\x02"
        + b"\x39" + (1_700_000_000_000_000_001).to_bytes(8, "little")
        + b"\x41" + (1_700_000_000_000_000_002).to_bytes(8, "little")
        + field(9, attribute)
    )
    request = bytes.fromhex("0a") + bytes([len(span) + 4]) + bytes.fromhex("12") + bytes([len(span) + 2]) + field(2, span)
    (row,) = logs.flatten_spans(logs.decode_payloads(_payloads(spark, [request]))).collect()
    assert (bytes(row["trace_id"]), bytes(row["span_id"]), bytes(row["parent_span_id"])) == (b"\x0a" * 16, b"\x0b" * 8, b"\x0c" * 8)
    assert (row["name"], row["start_ns"], row["end_ns"]) == ("pay", 1_700_000_000_000_000_001, 1_700_000_000_000_000_002)
    assert [(a["key"], a["value"]["string_value"]) for a in row["attributes"]] == [("host", "web-7")]


def test_resource_attributes_are_dropped_and_types_kept(spark):
    span = {"attrs": [("host", 7), ("flag", True), ("ratio", 0.5), ("list", ["a"]), ("host_address", "1.2.3.4")]}
    spans = logs.flatten_spans(logs.decode_payloads(_payloads(spark, [_request([[[span]]])]))).collect()
    (row,) = spans
    attrs = [(a["key"], tuple(a["value"])) for a in row["attributes"]]
    assert attrs == [
        ("host", (None, None, 7, None)),
        ("flag", (None, True, None, None)),
        ("ratio", (None, None, None, 0.5)),
        ("list", (None, None, None, None)),
        ("host_address", ("1.2.3.4", None, None, None)),
    ]
    assert "service.name" not in [a["key"] for a in row["attributes"]]


def test_times_above_two_to_the_63_read_negative(spark):
    span = {"start": -1, "end": 2**63 - 1}
    (row,) = logs.flatten_spans(logs.decode_payloads(_payloads(spark, [_request([[[span]]])]))).collect()
    assert row["start_ns"] == -1 and row["end_ns"] == 2**63 - 1


def test_corrupt_empty_and_null_payloads(spark):
    good = _request([[[{}]]])
    values = [good, b"", b"\xff\xff\xff", good[: len(good) // 2], None, good]
    requests = logs.decode_payloads(_payloads(spark, values))
    dead = {r["offset"]: r["error_kind"] for r in logs.corrupt_payloads(requests).collect()}
    assert dead == {2: "undecodable", 3: "undecodable", 4: "null_value"}
    spans = logs.flatten_spans(requests).collect()
    assert sorted(r["offset"] for r in spans) == [0, 5]


def test_avro_long_vectors(spark):
    values = [0, -1, 63, 64, 123, 1772531417086, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = [r[0] for r in df.select(F.hex(encode_record([F.col("n")], ["long"]))).collect()]
    assert got[:6] == ["00", "01", "7E", "8001", "F601", "FCFFD7B19667"]
    assert got[6] == "FF" * 9 + "01"
    assert got[7] == "FE" + "FF" * 8 + "01"


def test_avro_string_is_length_prefixed_utf8(spark):
    df = spark.createDataFrame([("",), ("é" * 40,)], "s string")
    got = [bytes(r[0]) for r in df.select(encode_record([F.col("s")], ["string"])).collect()]
    assert got[0] == b"\x00"
    assert got[1] == bytes([0xA0, 0x01]) + ("é" * 40).encode()


def _read_span_record(value: bytes) -> tuple:
    """Decode a framed span record with the span schema: strings and two longs."""
    from tracemill.sources.avro import _read_long, _read_string

    pos = 5
    out = []
    for _, _, dtype in CANONICAL_FIELDS:
        if dtype.typeName() == "long":
            v, pos = _read_long(value, pos)
        else:
            v, pos = _read_string(value, pos)
        out.append(v)
    assert pos == len(value)
    return tuple(out)


def test_encode_spans_round_trip(spark):
    names = [c for c, _, _ in CANONICAL_FIELDS]
    row = tuple(
        1772531417086 if c == "start_ms" else -5 if c == "end_ms" else ("ünïcode-" + c if c != "name" else "")
        for c in names
    )
    schema = ", ".join(f"{c} {'long' if c in ('start_ms', 'end_ms') else 'string'}" for c in names)
    df = spark.createDataFrame([row], schema)
    (out,) = encode_spans(df, 5).collect()
    value = bytes(out["value"])
    assert value[:5] == b"\x00\x00\x00\x00\x05"
    assert bytes(out["key"]) == row[0].encode()
    assert _read_span_record(value) == row


def test_encode_token_events_round_trip(spark):
    # A made-up token and secret, for the test only.
    event = ("CLONED", ("tok", "owner", "sëcret", 123, ""), "orig")
    rows = [("tok", 0, 1, T0, event), ("tok", 0, 2, T0, None), (None, 1, 3, T0, event)]
    df = spark.createDataFrame(rows, TOKEN_EVENTS)
    out = sorted(encode_token_events(df, 3).collect(), key=lambda r: r["offset"])
    assert out[1]["value"] is None and bytes(out[1]["key"]) == b"tok"
    assert out[2]["key"] is None
    value = bytes(out[0]["value"])
    assert value[:5] == b"\x00\x00\x00\x00\x03"
    decoded = read_token_event(value[5:])
    assert decoded == {
        "type": "CLONED",
        "token": {"value": "tok", "owner_id": "owner", "secret": "sëcret", "created": 123, "alias": ""},
        "cloned_token": "orig",
    }


@pytest.mark.parametrize(
    "value, kind",
    [
        (b"\x01\x00\x00\x00\x03\x00", "magic"),
        (b"\x00\x00\x00", "magic"),
        (b"\x00\x00\x00\x00\x09\x00", "schema_id"),
        (b"\x00\x00\x00\x00\x03\x0a", "body"),
        (b"\x00\x00\x00\x00\x03\x00\x06tok", "body"),
    ],
)
def test_token_event_dead_letters(spark, value, kind):
    log = spark.createDataFrame([(b"k", value, "token-events", 0, 0, T0)], TOKEN_LOG)
    versions = spark.createDataFrame(
        [(3, "token-events-value", 1, "AVRO", "{}", T0)],
        "schema_id int, subject string, version int, schema_type string, schema string, registered_at timestamp",
    )
    classified = logs.classify_token_events(log, versions)
    (row,) = classified.collect()
    assert row["error_kind"] == kind and row["event"] is None


def _python_varint(n: int) -> bytes:
    u = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        byte = u & 0x7F
        u >>= 7
        if u:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def test_avro_long_matches_plain_python_encoder_on_boundaries(spark):
    import random

    rng = random.Random(7)
    values = {0, 1, -1, 2**63 - 1, -(2**63)}
    for bits in range(1, 64):
        for delta in (-1, 0, 1):
            for sign in (1, -1):
                v = sign * (2**bits + delta) // 2
                if -(2**63) <= v < 2**63:
                    values.add(v)
    values |= {rng.randrange(-(2**63), 2**63) for _ in range(200)}
    values = sorted(values)
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = [bytes(r[0]) for r in df.select(encode_record([F.col("n")], ["long"])).collect()]
    assert got == [_python_varint(v) for v in values]


def test_record_with_a_null_field_is_null(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("c", None)], "s string, n long")
    got = [r[0] for r in df.select(encode_record([F.col("s"), F.col("n")], ["string", "long"], b"\x00")).collect()]
    assert got[0] == bytearray(b"\x00\x02a\x02") and got[1] is None and got[2] is None
