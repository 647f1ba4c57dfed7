"""Command-line entry point for the span flows.

    python -m tracemill ingest  --tables DIR --out DIR [--as-of]
    python -m tracemill stream  --tables DIR --out DIR [--changelog DIR] [--trigger "5 seconds" | --available-now]
    python -m tracemill tokens  --tables DIR --out DIR [--available-now]

``ingest`` runs the batch flow over the trace log and writes accepted spans
(grouped by token), rejects with their reason, counts and dead letters below
``--out``. ``stream`` runs the same flow as a checkpointed stream over the
trace-log folder, rebuilding the registry for every micro-batch from the
token log, or from the changelog folder that ``tokens`` keeps when
``--changelog`` names it. ``tokens`` streams the token log into that
changelog. The checkpoint folder is ``--out``/checkpoint.
"""

from __future__ import annotations

import argparse
import os

from tracemill.plans.flows import filtered_token_log, ingest_outputs, write_ingest_outputs
from tracemill.operators.tokens import token_registry, token_validity_intervals
from tracemill.plans.tables import Tables
from tracemill.session import build_session
from tracemill.streaming import flows as streams


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tracemill")
    parser.add_argument("command", choices=["ingest", "stream", "tokens"])
    parser.add_argument("--tables", required=True, help="folder with otlp_payloads, token_events, ...")
    parser.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--as-of", action="store_true", help="judge each span by the registry at its arrival")
    parser.add_argument("--trigger", default="5 seconds", help="processing-time trigger of a stream")
    parser.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    parser.add_argument("--changelog", default=None, help="output folder of the tokens stream to read the registry from")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    tables = Tables(spark, args.tables)
    trigger = "available_now" if args.available_now else args.trigger
    checkpoint = os.path.join(args.out, "checkpoint")
    if args.command == "ingest":
        filtered = filtered_token_log(tables.token_log(), tables.schema_versions())
        if args.as_of:
            outputs = ingest_outputs(tables.payloads(), intervals=token_validity_intervals(filtered))
        else:
            outputs = ingest_outputs(tables.payloads(), registry=token_registry(filtered))
        write_ingest_outputs(outputs, args.out)
    elif args.command == "stream":
        if args.changelog:
            def changelog():
                return streams.read_changelog(spark, args.changelog, keep_batch_id=True)
        else:
            def changelog():
                return filtered_token_log(tables.token_log(), tables.schema_versions())
        query = streams.start_span_stream(
            tables.payloads(stream=True),
            changelog=changelog,
            out_dir=args.out,
            checkpoint=checkpoint,
            trigger=trigger,
        )
        query.awaitTermination()
    else:
        query = streams.start_token_stream(
            tables.token_log(stream=True), tables.schema_versions(), args.out, checkpoint, trigger
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
