"""Critical paths, load, latency and carry-over against plain Python over made-up spans."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tracemill.operators import critical, summaries
from tracemill.plans import jobs
from tracemill.schemas import CANONICAL_COLUMNS, CANONICAL_SPAN

HOUR = 3_600_000


def table(spark, spans: list[dict]):
    rows = [tuple(s.get(c, 0 if c.endswith("_ms") else "x") for c in CANONICAL_COLUMNS) for s in spans]
    return spark.createDataFrame(rows, CANONICAL_SPAN)


def made_up_spans(seed: int, n: int = 400) -> list[dict]:
    """Spans made up for the tests: repeated ones, IDs used twice, missing parents and circles."""
    pick = random.Random(seed)
    spans = []
    for _ in range(n):
        start = pick.randrange(0, 90 * HOUR) if pick.random() < 0.5 else pick.randrange(5 * HOUR, 5 * HOUR + 300)
        spans.append({
            "landscape_token": pick.choice("AB"), "trace_id": f"t{pick.randrange(40)}", "span_id": f"s{pick.randrange(12)}",
            "parent_span_id": pick.choice(["", "gone", *(f"s{i}" for i in range(12))]), "start_ms": start,
            "end_ms": start + pick.randrange(-3, 200), "app_name": pick.choice("pq"), "operation_fqn": f"a.B.{pick.choice('mn')}",
        })
    return spans + spans[: n // 4]


def expected_paths(spans: list[dict]) -> list[tuple]:
    traces: dict[tuple, dict[str, dict]] = {}
    for s in sorted(spans, key=lambda s: (-s["end_ms"], s["start_ms"], s["parent_span_id"], s["operation_fqn"], s["app_name"])):
        traces.setdefault((s["landscape_token"], s["trace_id"]), {}).setdefault(s["span_id"], s)
    out = []
    for trace, by_id in traces.items():
        def last(which):
            return min((s for s in by_id.values() if which(s["parent_span_id"])), key=lambda s: (-s["end_ms"], s["start_ms"], s["span_id"]), default=None)

        path, step = [], last(lambda p: p not in by_id)
        while step:
            path.append(step)
            step = last(lambda p, at=step["span_id"]: p == at)
        for k, s in enumerate(path):
            following = path[k + 1]["end_ms"] - path[k + 1]["start_ms"] if k + 1 < len(path) else 0
            out.append((*trace, k, s["span_id"], s["app_name"], s["operation_fqn"], s["start_ms"], s["end_ms"], s["end_ms"] - s["start_ms"] - following))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_critical_paths(spark, seed):
    spans = made_up_spans(seed)
    assert sorted(map(tuple, critical.critical_paths(table(spark, spans)).collect())) == expected_paths(spans)


def test_long_chain_takes_few_rounds_and_circles_end(spark, monkeypatch):
    chain = [{"landscape_token": "A", "trace_id": "t", "span_id": f"s{i}", "parent_span_id": f"s{i - 1}" if i else "", "end_ms": 9} for i in range(3000)]
    ring = [{"landscape_token": "A", "trace_id": "r", "span_id": f"s{i}", "parent_span_id": f"s{(i + 1) % 5}"} for i in range(5)]
    stored = []
    monkeypatch.setattr(critical, "snapshot", lambda df, name, real=critical.snapshot: stored.append(name) or real(df, name))
    rows = critical.critical_paths(table(spark, chain + ring)).collect()
    assert sorted((r["step"], r["span_id"]) for r in rows) == [(i, f"s{i}") for i in range(3000)]
    assert stored.count("chain-round") <= 13


def test_peak_parallel_spans(spark):
    spans = made_up_spans(3)
    want = {}
    for s in {tuple(s.items()) for s in spans}:
        s = dict(s)
        for ms in range(s["start_ms"], s["end_ms"] + 1):
            at = want.setdefault((s["landscape_token"], s["app_name"]), {})
            at[ms] = at.get(ms, 0) + 1
    want = sorted((*app, max(at.values()), min(ms for ms, n in at.items() if n == max(at.values()))) for app, at in want.items())
    assert sorted(map(tuple, summaries.peak_parallel_spans(table(spark, spans).distinct()).collect())) == want


def test_peak_counts_equal_spans_once_and_tells_others_apart(spark):
    # Made-up spans whose texts differ only in nulls, empty texts or where one column ends.
    texts = [("ab", "c"), ("a", "bc"), (None, "c"), ("", "c"), ("-", "c"), ("c", None), ("1:c", ""), ("", "1:c")]
    spans = [{"span_id": a, "parent_span_id": b, "start_ms": 5, "end_ms": 5} for a, b in texts]
    assert [tuple(r) for r in summaries.peak_parallel_spans(table(spark, spans * 3)).collect()] == [("x", "x", len(texts), 5)]


def test_peak_of_spans_that_run_past_seconds_and_hours(spark):
    times = [(10, 3 * HOUR), (999, 999), (HOUR - 1, HOUR), (HOUR, HOUR), (2 * HOUR + 1000, 2 * HOUR + 1999), (2 * HOUR + 2000, 2 * HOUR + 2000), (9, 8)]
    spans = [{"start_ms": start, "end_ms": end} for start, end in times]
    assert [tuple(r) for r in summaries.peak_parallel_spans(table(spark, spans)).collect()] == [("x", "x", 3, HOUR)]


def test_peak_shuffles_only_application_and_times(spark, small_tables):
    plan = jobs.peak_parallel_spans(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles
    assert not [line for line in shuffles if "operation_fqn" in line or "host_name" in line or "trace_id" in line]


@pytest.mark.parametrize("hours", [(None, None), (5 * HOUR, 40 * HOUR)])
def test_latency_stays_within_its_error(spark, hours):
    spans = made_up_spans(4, 6000)
    low, high = hours
    groups: dict[tuple, list[int]] = {}
    for s in {tuple(s.items()) for s in spans}:
        s = dict(s)
        if (low is None or s["start_ms"] >= low) and (high is None or s["start_ms"] < high):
            groups.setdefault((s["landscape_token"], s["app_name"], s["operation_fqn"]), []).append(s["end_ms"] - s["start_ms"])
    hourly = summaries.hourly_durations(table(spark, spans).distinct())
    found = {tuple(r)[:3]: r for r in summaries.operation_latency(hourly, *hours).collect()}
    assert found.keys() == groups.keys()
    for key, durations in groups.items():
        n = len(durations)
        assert found[key]["spans"] == n
        for name, q in summaries.QUANTILES.items():
            value = found[key][name]
            assert value in durations
            assert sum(d <= value for d in durations) >= (q - 0.02) * n and sum(d < value for d in durations) <= (q + 0.02) * n


def test_latency_needs_whole_hours(spark):
    with pytest.raises(ValueError):
        summaries.operation_latency(summaries.hourly_durations(table(spark, [])), 5)


def test_trace_carryover(spark):
    pick = random.Random(5)
    spans = [{"landscape_token": pick.choice("AB"), "trace_id": f"t{pick.randrange(30000)}", "start_ms": pick.randrange(4) * 24 * HOUR + 7} for _ in range(90000)]
    spans += [{"landscape_token": "C", "trace_id": "t", "start_ms": 20 * 24 * HOUR}]
    days: dict[tuple, set[str]] = {}
    for s in spans:
        days.setdefault((s["landscape_token"], s["start_ms"] // (24 * HOUR)), set()).add(s["trace_id"])
    found = {(r["landscape_token"], (r["day"] - dt.date(1970, 1, 1)).days): r for r in summaries.trace_carryover(summaries.daily_traces(table(spark, spans))).collect()}
    assert found.keys() == days.keys()
    for (token, day), traces in days.items():
        earlier = days.get((token, day - 1), set())
        assert abs(found[token, day]["traces"] - len(traces)) <= 0.05 * len(traces)
        assert abs(found[token, day]["continued"] - len(traces & earlier)) <= 0.05 * len(traces | earlier)
