"""tracemill: Spark-native ingestion of OpenTelemetry trace spans.

The package turns raw trace logs into clean, analysis-ready span tables. Every
operator is a ``DataFrame -> DataFrame`` function that works on batch tables and
on Structured Streaming micro-batches alike:

* ``sources``    read the trace and token logs with fixed schemas and decode their
                 binary payloads (OTLP protobuf, framed Avro).
* ``functions``  column-expression helpers (blank test, hex IDs, attribute lookup,
                 Avro varints) that stay inside the JVM.
* ``operators``  attribute extraction, defaults, validation, token registry,
                 authorization joins, counters, Avro export and sinks.
* ``plans``      the end-to-end flows and the table-folder jobs built from them.
* ``streaming``  checkpointed streaming versions of the flows.
"""

__version__ = "0.1.0"
