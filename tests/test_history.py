"""The stored span history and recovered spans against the plain-Python model of the rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import model
from compare import normalize, rows_of_spark
from conftest import data_root
from test_model import _payload_spans
from tracemill.operators.auth import prepare_lookup
from tracemill.operators.tokens import token_registry, token_registry_asof, token_validity_intervals
from tracemill.plans import jobs
from tracemill.plans.flows import (
    arrival_days, early_spans, filtered_token_log, merge_history_day, parse_instant, recover_early_spans,
)
from tracemill.plans.tables import Tables
from tracemill.sources.history import SpanHistory
from tracemill.streaming.flows import read_stream_spans


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = data_root()
    for candidate in (os.path.join(root, request.param), os.path.join(os.path.dirname(root.rstrip("/")), request.param)):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip(f"no {request.param} folder")


def verdicts(tables):
    """Canonical record, arrival, and the verdicts now and at arrival, of each span of the trace log."""
    good, _ = model.decoded_token_events(tables)
    now, then = model.registry(good), {}
    for row in _payload_spans(tables)[0]:
        at, fields = model.utc(row["arrival_ts"]), model.span_fields(row)
        if at not in then:
            then[at] = model.registry(good, at)
        yield model.canonical(fields), at, model.reject_reason(fields, now) is None, model.reject_reason(fields, then[at]) is None


def test_history_holds_each_accepted_span_once(spark, tables):
    first = {}
    for span, at, _, accepted in verdicts(tables):
        if accepted:
            first[span] = min(at, first.get(span, at))
    want = sorted((normalize((*span, at)) for span, at in first.items()), key=repr)
    assert rows_of_spark(jobs.merge_span_history(spark, tables)) == want


def test_repeated_and_reordered_days_change_nothing(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    lookup = prepare_lookup(intervals=token_validity_intervals(filtered_token_log(t.token_log(), t.schema_versions())))
    days = arrival_days(t.payloads())
    history = SpanHistory(spark, scratch, buckets=2)
    for day in [*days[::-1], days[0]]:
        merge_history_day(history, t.payloads(), day, lookup)
        history = SpanHistory(spark, scratch, buckets=5)  # a stored table keeps its own number
    assert rows_of_spark(history.read()) == rows_of_spark(jobs.merge_span_history(spark, small_tables))


def test_merge_that_lost_the_race_starts_again(spark, small_tables, scratch, monkeypatch):
    spans = jobs.merge_span_history(spark, small_tables)
    one, two = spans.where("start_ms % 2 = 0"), spans.where("start_ms % 2 = 1")
    history, replace, raced = SpanHistory(spark, scratch), SpanHistory._replace, []

    def slow(self, *args):
        if not raced:  # another merge commits first
            raced.append(True)
            SpanHistory(spark, scratch).merge(two)
        return replace(self, *args)

    monkeypatch.setattr(SpanHistory, "_replace", slow)
    history.merge(one)
    assert rows_of_spark(history.read()) == rows_of_spark(spans)


def test_recovered_are_the_spans_that_only_came_too_early(spark, tables):
    want = sorted((span for span, _, now, then in verdicts(tables) if now and not then), key=repr)
    assert rows_of_spark(jobs.recover_early_spans(spark, tables)) == want


def test_a_later_run_recovers_only_what_is_new(spark, medium_tables, scratch):
    t = Tables(spark, medium_tables)
    log = filtered_token_log(t.token_log(), t.schema_versions())
    intervals = token_validity_intervals(log)
    then = early_spans(t.payloads(), token_registry_asof(log, parse_instant("2026-03-04T00:00:00Z")), intervals)
    now = early_spans(t.payloads(), token_registry(log), intervals)
    recover_early_spans(then, scratch)
    first = Counter(rows_of_spark(read_stream_spans(spark, scratch))) if then.count() else Counter()
    for _ in range(2):
        recover_early_spans(now, scratch)
        found = Counter(rows_of_spark(read_stream_spans(spark, scratch)))
        assert found == first | Counter(rows_of_spark(now.drop("partition", "offset")))
    assert found
