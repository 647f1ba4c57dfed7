"""Commit comparison, causes of refused spans and erased tenants against the plain-Python model of the rules."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import types as T

import model
from compare import normalize, rows_of_spark
from tracemill.operators.commits import commit_changes
from tracemill.plans import jobs
from tracemill.schemas import CANONICAL_COLUMNS, CANONICAL_SPAN
from tracemill.sources.history import HISTORY, SpanHistory


def expected_changes(first_seen: dict[tuple, object]) -> list[tuple]:
    """``first_seen`` maps distinct canonical records to their first arrival."""
    at = {c: i for i, c in enumerate(CANONICAL_COLUMNS)}
    uses, firsts = defaultdict(lambda: defaultdict(list)), defaultdict(dict)
    for span, arrival in first_seen.items():
        app, commit = (span[at["landscape_token"]], span[at["app_name"]]), span[at["git_commit_checksum"]]
        if commit not in ("", "UNKNOWN"):
            uses[app, commit][span[at["operation_fqn"]]].append(span[at["end_ms"]] - span[at["start_ms"]])
            firsts[app][commit] = min(arrival, firsts[app].get(commit, arrival))
    out = []
    for app, seen in firsts.items():
        order = sorted(seen, key=lambda c: (seen[c], c))
        for before, commit in zip(order, order[1:]):
            old, new = uses[app, before], uses[app, commit]
            for name in sorted({*old, *new}):
                a, b = old.get(name, []), new.get(name, [])
                out.append((*app, commit, before, name, len(a), len(b), sum(a) / len(a) if a else None, sum(b) / len(b) if b else None))
    return sorted(map(normalize, out), key=repr)


def test_commit_changes_of_span_rows(spark, any_tables):
    reg, first = model.registry(model.decoded_token_events(any_tables)[0]), {}
    for row in model.read_rows(f"{any_tables}/span_rows.parquet"):
        fields = model.span_fields(row)
        if model.reject_reason(fields, reg) is None:
            span, at = model.canonical(fields), model.utc(row["arrival_ts"])
            first[span] = min(at, first.get(span, at))
    assert rows_of_spark(jobs.commit_changes(spark, any_tables)) == expected_changes(first)


def test_commit_changes_with_ties_and_missing_commits(spark):
    def span(commit, name, ms, at):
        values = {"git_commit_checksum": commit, "operation_fqn": name, "start_ms": 10, "end_ms": 10 + ms}
        return tuple(values.get(c, "x") for c in CANONICAL_COLUMNS), at

    first = dict([
        span("c2", "a.B.m", 5, 1), span("c1", "a.B.m", -3, 1), span("c1", "a.B.n", 4, 9), span("c3", "a.B.n", 6, 7),
        span("c3", "a.B.n", 7, 8), span("", "a.B.n", 1, 2), span("UNKNOWN", "a.B.n", 1, 2),
    ])
    rows = spark.createDataFrame([(*s, at) for s, at in first.items()], T.StructType([*CANONICAL_SPAN.fields, T.StructField("first_arrival", T.IntegerType())]))
    assert rows_of_spark(commit_changes(rows)) == expected_changes(first)


def expected_causes(tables) -> list[tuple]:
    events = model.decoded_token_events(tables)[0]
    history = defaultdict(dict)
    for e in model.filtered(events):
        if e["key"] is not None:
            history[e["key"]][e["partition"], e["offset"]] = e
    intervals = defaultdict(list)
    for key, records in history.items():
        order = sorted(records.values(), key=lambda e: (e["offset"], e["arrival_ts"], e["partition"]))
        for e, following in zip(order, [*order[1:], None]):
            if e["event"] and e["event"]["token"]["value"] == key:
                intervals[key].append((e["event"]["token"]["secret"], e["arrival_ts"], following and following["arrival_ts"]))
    found = defaultdict(list)
    for row in model.read_rows(f"{tables}/span_rows.parquet"):
        f, at = model.span_fields(row), model.utc(row["arrival_ts"])
        known = intervals.get(f["token"], [])
        own = [(a, b) for secret, a, b in known if secret == f["secret"]]
        if model.reject_reason(f, auth=any(a <= at and (b is None or at < b) for a, b in own)) == "unauthorized":
            cause = (
                "outdated" if any(b is not None and b <= at for _, b in own) else "early" if any(a > at for a, _ in own)
                else "wrong_secret" if known else "unknown_token"
            )
            found[f["token"], f["host"], f["app"], cause].append(at)
    return sorted((normalize((*k, len(v), min(v), max(v))) for k, v in found.items()), key=repr)


def test_unauthorized_causes(spark, any_tables):
    assert rows_of_spark(jobs.unauthorized_causes(spark, any_tables)) == expected_causes(any_tables)


def stored_tokens(spark, path) -> set[str]:
    """Tokens in all files below the table's folder, whether readers still follow them or not."""
    files = spark.read.schema(HISTORY).option("recursiveFileLookup", "true").parquet(os.path.join(path, "parts"))
    return {r[0] for r in files.select("landscape_token").distinct().collect()}


def test_purge_erases_tenants_from_every_file(spark, scratch):
    def spans(*tokens):
        rows = [tuple({"landscape_token": t, "start_ms": d * 86_400_000, "end_ms": 1}.get(c, "x") for c in CANONICAL_COLUMNS) for t in tokens for d in (1, 2)]
        return spark.createDataFrame(rows, CANONICAL_SPAN).selectExpr("*", "timestamp_seconds(5) as first_arrival")

    def tokens():
        return sorted(r["landscape_token"] for r in history.read().collect())

    history = SpanHistory(spark, scratch, buckets=2)
    kept = spark.createDataFrame([("A",), ("B",), ("never used",)], "landscape_token string")
    assert history.purge(kept) == []  # nothing is stored yet
    history.merge(spans("A", "gone"))
    history.merge(spans("B", "gone", " A"))
    for _ in range(2):
        assert history.purge(kept) == []
        assert tokens() == ["A", "A", "B", "B"] and stored_tokens(spark, scratch) == {"A", "B"}
    history.merge(spans("gone"))
    assert "gone" in tokens()
    other = SpanHistory(spark, scratch)  # deletes nothing that it did not write
    left = other.purge(kept)
    assert tokens() == ["A", "A", "B", "B"] and left and all(os.path.isdir(f.removeprefix("file:")) for f in left)
    other.purge(kept.where("false"))
    assert tokens() == []
    history.merge(spans("A"))
    assert tokens() == ["A", "A"]


def test_purge_keeps_exactly_the_registered(spark, any_tables):
    keys = {r["key"] for r in jobs.token_registry(spark, any_tables).collect()}
    every = jobs.merge_span_history(spark, any_tables).collect()
    want = sorted((normalize(tuple(r)) for r in every if r["landscape_token"] in keys), key=repr)
    assert rows_of_spark(jobs.purge_deleted_tokens(spark, any_tables)) == want
