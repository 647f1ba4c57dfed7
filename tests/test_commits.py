"""The commit log of streams: folding, looking back, and attempts that lost."""

from __future__ import annotations

import os

from tracemill.streaming import commits


def test_log_is_folded_and_read_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(commits, "GROUP", 3)
    for batch in range(8):
        assert commits.committed_attempt(spark, scratch, batch, "outputs") is None
        commits.commit(spark, scratch, batch, f"a{batch}")
    commits.commit(spark, scratch, 7, "z-retried")
    assert {tuple(r) for r in commits.committed(spark, scratch).collect()} == {(b, f"a{b}") for b in range(8)}
    assert commits.committed_attempt(spark, scratch, 7, "outputs") == "a7"
    folded = os.listdir(os.path.join(scratch, "_commits", "outputs", "folded"))
    assert sum(f.endswith(".parquet") for f in folded) == 2


def test_looking_back_crosses_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(commits, "GROUP", 3)
    assert commits.latest_commit_before(spark, scratch, 5, "registry") is None
    commits.commit(spark, scratch, 1, "one", log="registry")
    assert commits.latest_commit_before(spark, scratch, 1, "registry") is None
    assert commits.latest_commit_before(spark, scratch, 8, "registry") == (1, "one")
