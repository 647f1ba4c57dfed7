"""The command-line batch flow writes all four outputs consistently."""

from __future__ import annotations

import os

from tracemill.__main__ import main
from tracemill.plans import jobs


def test_ingest_writes_outputs(spark, small_tables, scratch):
    out = os.path.join(scratch, "out")
    main(["ingest", "--tables", small_tables, "--out", out])
    counts = spark.read.parquet(os.path.join(out, "counts")).first()
    spans = spark.read.parquet(os.path.join(out, "spans"))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    letters = spark.read.parquet(os.path.join(out, "dead_letters"))
    assert counts["valid"] == spans.count() == jobs.ingest_spans(spark, small_tables).count()
    assert counts["invalid"] == rejects.count()
    assert counts["dead_letters"] == letters.count()
    assert counts["received"] == counts["valid"] + counts["invalid"]
