"""Table-driven cases for attribute reading, defaults, names, IDs, times and rules."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tracemill.operators import spans as span_ops
from tracemill.operators import validation
from tracemill.operators.tokens import filter_token_events, token_registry
from tracemill.operators.auth import known_token_spans
from tracemill.schemas import SPAN_ROWS, TOKEN_EVENTS

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)

# A well-formed span's attributes; the credentials are made up for the test.
BASE = {
    "landscape.token.id": "tenant-7",
    "landscape.token.secret": "made-up-key",
    "git_commit_checksum": "9f31c0d",
    "host": "shop-node-03",
    "host_address": "10.20.30.40",
    "service.name": "orders",
    "service.instance.id": "17",
    "telemetry.sdk.language": "python",
    "java.fqn": "shop.cart.Basket.add",
    "k8s.pod.name": "orders-5d9f",
    "k8s.namespace.name": "retail",
    "k8s.deployment.name": "orders-web",
    "k8s.node.name": "worker-2",
}
TOKEN, SECRET = BASE["landscape.token.id"], BASE["landscape.token.secret"]
START = 1_772_452_800_123_999_999  # nanoseconds


def _value(v):
    if v is None:
        return (None, None, None, None)
    if isinstance(v, str):
        return (v, None, None, None)
    if isinstance(v, bool):
        return (None, v, None, None)
    if isinstance(v, int):
        return (None, None, v, None)
    return (None, None, None, v)


def span_row(attrs=None, name="checkout", start=START, end=START + 45_000_000,
             trace=bytes(range(16)), span=bytes(range(160, 168)), parent=bytes(range(176, 184)),
             extra=None, offset=0):
    attrs = dict(BASE if attrs is None else attrs)
    entries = [(k, _value(v)) for k, v in attrs.items()] + list(extra or [])
    return (0, offset, T0, trace, span, parent, name, start, end, entries)


def fields(spark, rows):
    df = spark.createDataFrame(rows, SPAN_ROWS)
    return span_ops.span_fields(df)


def one(spark, row):
    return fields(spark, [row]).collect()[0]


def reason(spark, row, registry=None):
    df = spark.createDataFrame([row], SPAN_ROWS)
    return validation.checked_spans(df, registry).collect()[0]["reject_reason"]


def test_full_read(spark):
    r = one(spark, span_row())
    columns = ["landscape_token", "secret", "git_commit_checksum", "host_name", "host_ip", "app_name", "app_instance_id",
               "app_language", "operation_fqn", "k8s_pod", "k8s_namespace", "k8s_deployment", "k8s_node"]
    assert [r[c] for c in columns] == list(BASE.values())


def test_hex_ids_and_truncation(spark):
    r = one(spark, span_row())
    assert r["trace_id_hex"] == "000102030405060708090a0b0c0d0e0f"
    assert (r["span_id_hex"], r["parent_span_id_hex"]) == ("a0a1a2a3a4a5a6a7", "b0b1b2b3b4b5b6b7")
    long = one(spark, span_row(trace=bytes(range(32)), span=bytes(range(160, 172)), parent=b""))
    assert (long["trace_id_hex"], long["span_id_hex"], long["parent_span_id_hex"]) == (r["trace_id_hex"], r["span_id_hex"], "")


@pytest.mark.parametrize("ns, ms", [(START, 1_772_452_800_123), (999_999, 0), (-1_500_000, -1), (None, 0)])
def test_times_truncate(spark, ns, ms):
    assert one(spark, span_row(start=ns))["start_ms"] == ms


@pytest.mark.parametrize(
    "key, column, default",
    [
        ("landscape.token.id", "landscape_token", "mytokenvalue"),
        ("landscape.token.secret", "secret", "mytokensecret"),
        ("host", "host_name", "UNKNOWN-HOST"),
        ("host_address", "host_ip", "0.0.0.0"),
        ("service.name", "app_name", "UNKNOWN-APPLICATION"),
        ("service.instance.id", "app_instance_id", "0"),
        ("telemetry.sdk.language", "app_language", "UNKNOWN"),
        ("git_commit_checksum", "git_commit_checksum", "UNKNOWN"),
    ],
)
def test_missing_attribute_takes_default(spark, key, column, default):
    attrs = {k: v for k, v in BASE.items() if k != key}
    assert one(spark, span_row(attrs))[column] == default


def test_short_names_are_padded(spark):
    """A name of fewer than three parts gets the missing ones from the front of the default name."""
    attrs = {k: v for k, v in BASE.items() if k != "java.fqn"}
    full, default = ["eu", "shop", "Basket", "total"], ["unknownpkg", "UnknownClass", "unknownMethod"]
    names = [".".join(full[-n:]) for n in range(1, 5)] + ["", None]
    rows = fields(spark, [span_row(attrs, name=n, offset=i) for i, n in enumerate(names)]).collect()
    padded = [".".join(default[: max(3 - n, 0)] + full[-n:]) for n in range(1, 5)]
    assert [r["operation_fqn"] for r in sorted(rows, key=lambda r: r["offset"])] == padded + [".".join(default)] * 2


def test_operation_precedence(spark):
    attrs = dict(BASE, **{"code.namespace": "", "code.function": "add"})
    assert one(spark, span_row(attrs))["operation_fqn"] == ".add"
    attrs = dict(BASE, **{"code.namespace": "shop.Cart"})
    assert one(spark, span_row(attrs))["operation_fqn"] == BASE["java.fqn"]
    attrs = dict(BASE, **{"java.fqn": ""})
    assert one(spark, span_row(attrs))["operation_fqn"] == ""


def test_last_duplicate_wins_and_non_strings_read_empty(spark):
    extra = [("host", _value("first")), ("host", _value("second")), ("service.instance.id", _value(7))]
    attrs = {k: v for k, v in BASE.items() if k not in ("host", "service.instance.id")}
    r = one(spark, span_row(attrs, extra=extra))
    assert r["host_name"] == "second" and r["app_instance_id"] == ""
    # An array value leaves all arms null and reads as ''.
    r = one(spark, span_row(attrs, extra=[("host", (None, None, None, None))]))
    assert r["host_name"] == ""


def test_null_attribute_list(spark):
    row = span_row()[:9] + (None,)
    r = one(spark, row)
    assert r["landscape_token"] == "mytokenvalue" and r["host_name"] == "UNKNOWN-HOST"


BLANKS = ["", "\n", "\t", " ", "\u00a0", "\u3000"]


@pytest.mark.parametrize("blank", BLANKS)
@pytest.mark.parametrize(
    "key, expected",
    [
        ("landscape.token.id", "token_blank"),
        ("landscape.token.secret", "secret_blank"),
        ("host", "host_name"),
        ("host_address", "host_ip"),
        ("service.name", "app_name"),
        ("telemetry.sdk.language", "app_language"),
    ],
)
def test_blank_values_reject(spark, key, expected, blank):
    assert reason(spark, span_row(dict(BASE, **{key: blank}))) == expected


def test_bad_operation_names(spark):
    """Every name with a blank among its first three parts, or with fewer parts, is rejected."""
    names = [".".join(p) for p in itertools.product(("x", "", " "), repeat=3) if p != ("x", "x", "x")] + ["x", "x.x", "", " "]
    df = spark.createDataFrame([span_row(dict(BASE, **{"java.fqn": n})) for n in names], SPAN_ROWS)
    assert {r["reject_reason"] for r in validation.checked_spans(df).collect()} == {"operation_name"}


def test_operation_checks_only_three_parts(spark):
    assert reason(spark, span_row(dict(BASE, **{"java.fqn": "a.b.c."}))) is None


@pytest.mark.parametrize("start, end", [(0, 7), (7, 0), (0, 0), (-1, 5), (None, 5)])
def test_bad_times(spark, start, end):
    assert reason(spark, span_row(start=start, end=end)) in ("start_time", "end_time")


def test_small_and_reversed_times_pass(spark):
    assert reason(spark, span_row(start=7, end=7)) is None
    assert reason(spark, span_row(start=2 * START, end=START)) is None


def test_k8s_all_or_nothing(spark):
    attrs = dict(BASE)
    assert reason(spark, span_row(attrs)) is None
    spaces = dict(BASE, **{k: " " for k in ("k8s.pod.name", "k8s.namespace.name", "k8s.node.name", "k8s.deployment.name")})
    assert reason(spark, span_row(spaces)) is None
    partial = {k: v for k, v in BASE.items() if k != "k8s.node.name"}
    assert reason(spark, span_row(partial)) == "k8s_partial"
    none = {k: v for k, v in BASE.items() if not k.startswith("k8s.")}
    assert reason(spark, span_row(none)) is None


def test_short_ids_are_malformed_last(spark):
    assert reason(spark, span_row(parent=b"\x01\x02\x03")) == "malformed_id"
    assert reason(spark, span_row(span=b"\x01\x02\x03\x04")) == "malformed_id"
    assert reason(spark, span_row(trace=None)) == "malformed_id"
    assert reason(spark, span_row(span=b"\x00" * 12)) is None
    # Another failure wins over a short ID.
    assert reason(spark, span_row(dict(BASE, host=" "), span=b"\x01")) == "host_name"


def _registry(spark, events):
    df = spark.createDataFrame(events, TOKEN_EVENTS)
    return token_registry(filter_token_events(df))


def _event(kind, value=TOKEN, secret=SECRET):
    return (kind, (value, "owner-1", secret, 123, ""), "")


def test_token_sequences(spark):
    created = (TOKEN, 0, 1, T0, _event("CREATED"))
    tomb = (TOKEN, 0, 2, T0, None)
    assert _registry(spark, [created]).count() == 1
    assert _registry(spark, [created, tomb]).count() == 0
    for kind in ("DELETED", "ACCESS_GRANTED", "ACCESS_REVOKED", "CLONED"):
        assert _registry(spark, [(TOKEN, 0, 1, T0, _event(kind))]).count() == 0
    assert _registry(spark, [created, (TOKEN, 0, 2, T0, _event("DELETED"))]).count() == 1
    assert _registry(spark, [tomb, (TOKEN, 0, 3, T0, _event("CREATED"))]).count() == 1


def test_lookup_on_and_off(spark):
    live = _registry(spark, [(TOKEN, 0, 1, T0, _event("CREATED"))])
    gone = _registry(spark, [(TOKEN, 0, 1, T0, _event("CREATED")), (TOKEN, 0, 2, T0, None)])
    assert reason(spark, span_row(), live) is None
    assert reason(spark, span_row(), gone) == "unauthorized"
    assert reason(spark, span_row(dict(BASE, **{"landscape.token.secret": "wrong"})), live) == "unauthorized"
    assert reason(spark, span_row()) is None
    other = _registry(spark, [(TOKEN, 0, 1, T0, _event("CREATED", value="other"))])
    assert reason(spark, span_row(), other) == "unauthorized"
    # No credentials: the default pair passes only when it is registered.
    bare = {k: v for k, v in BASE.items() if not k.startswith("landscape.")}
    default_pair = _registry(spark, [("mytokenvalue", 0, 1, T0, _event("CREATED", "mytokenvalue", "mytokensecret"))])
    assert reason(spark, span_row(bare), default_pair) is None
    assert reason(spark, span_row(bare), live) == "unauthorized"


def test_known_tokens_ignore_secret(spark):
    live = _registry(spark, [(TOKEN, 0, 1, T0, _event("CREATED"))])
    rows = [span_row(dict(BASE, **{"landscape.token.secret": "wrong"})), span_row(dict(BASE, **{"landscape.token.id": "x"}))]
    filled = span_ops.fill_defaults(span_ops.extract_attributes(spark.createDataFrame(rows, SPAN_ROWS)))
    assert [r["landscape_token"] for r in known_token_spans(filled, live).collect()] == [TOKEN]


def test_repeated_rows_stay(spark):
    rows = [span_row(offset=1), span_row(offset=1)]
    df = spark.createDataFrame(rows, SPAN_ROWS)
    assert validation.valid_spans(validation.checked_spans(df)).count() == 2


def test_custom_rules_first_failure(spark):
    df = spark.createDataFrame([span_row(start=None), span_row(name=None), span_row()], SPAN_ROWS)
    rules = [("no_start", F.col("start_ns") > 0), ("named", F.col("name").isNotNull())]
    got = sorted((r["reject_reason"] or "") for r in validation.custom_rules(df, rules).collect())
    assert got == ["", "named", "no_start"]


def test_validity_intervals_across_offset_buckets(spark):
    from tracemill.operators.tokens import token_validity_intervals

    def at(h):
        return dt.datetime(2026, 3, 2, h)

    events = [
        ("k", 0, 1, at(1), _event("CREATED", "k", "s1")),
        ("k", 0, 2, at(2), _event("CREATED", "k", "s2")),
        ("k", 0, 7, at(3), None),
        ("k", 0, 7, at(3), None),
        ("k", 0, 15, at(4), _event("CREATED", "k", "s3")),
        ("j", 0, 3, at(5), _event("CREATED", "j", "t")),
    ]
    df = filter_token_events(spark.createDataFrame(events, TOKEN_EVENTS))
    for bucket in (1, 2, 5, 100):
        got = sorted(
            (r["key"], r["secret"], r["valid_from"], r["valid_to"], r["opened_offset"])
            for r in token_validity_intervals(df, offset_bucket=bucket).collect()
        )
        assert got == [
            ("j", "t", at(5), None, 3),
            ("k", "s1", at(1), at(2), 1),
            ("k", "s2", at(2), at(3), 2),
            ("k", "s3", at(4), None, 15),
        ], bucket
