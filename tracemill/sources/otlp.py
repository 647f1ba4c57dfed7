"""Decoding of OTLP trace payloads (``ExportTraceServiceRequest`` protobuf).

Spark cannot parse protobuf without the ``spark-protobuf`` package, so records
are handed to Python in Arrow batches and parsed with the ``protobuf`` runtime.
A parsed payload takes many times its own size, so each batch is decoded and
handed back in slices: a worker's memory follows the slice, not the number of
records that Spark puts in a batch. The result per record is its
``decode_error`` and the nested ``resource_spans`` that ``flatten_spans``
explodes in the JVM.

The message descriptor is built in code from the public OTLP trace
definition, so no generated classes or ``.proto`` files are needed. Start and
end times are declared ``sfixed64``: the wire bytes are the same as
``fixed64``, and the signed reading makes values of 2^63 or more negative.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tracemill.schemas import REQUESTS, SPAN

SLICE_BYTES = 1 << 20  # of payloads that are parsed at once


def requests_type(attribute_keys: Sequence[tuple[str, str]]) -> T.StructType:
    """``REQUESTS`` when only some attributes are read: one string column per key."""
    span = T.StructType(
        [f for f in SPAN.fields if f.name != "attributes"]
        + [T.StructField(name, T.StringType()) for _, name in attribute_keys]
    )
    groups = T.ArrayType(
        T.StructType(
            [T.StructField("scope_spans", T.ArrayType(T.StructType([T.StructField("spans", T.ArrayType(span))])))]
        )
    )
    return T.StructType([*REQUESTS.fields[:-1], T.StructField("resource_spans", groups)])


NULL_VALUE = "null_value"
UNDECODABLE = "undecodable"

_PROTO_PACKAGE = "tracemill.otlp.v1"

# (message, [(field name, number, type, label, message type)]) following the
# public OTLP trace and common definitions.
_MESSAGES = (
    ("AnyValue", [
        ("string_value", 1, "string", "optional", None),
        ("bool_value", 2, "bool", "optional", None),
        ("int_value", 3, "int64", "optional", None),
        ("double_value", 4, "double", "optional", None),
        ("array_value", 5, "message", "optional", "ArrayValue"),
        ("kvlist_value", 6, "message", "optional", "KeyValueList"),
        ("bytes_value", 7, "bytes", "optional", None),
    ]),
    ("ArrayValue", [("values", 1, "message", "repeated", "AnyValue")]),
    ("KeyValueList", [("values", 1, "message", "repeated", "KeyValue")]),
    ("KeyValue", [
        ("key", 1, "string", "optional", None),
        ("value", 2, "message", "optional", "AnyValue"),
    ]),
    ("InstrumentationScope", [
        ("name", 1, "string", "optional", None),
        ("version", 2, "string", "optional", None),
        ("attributes", 3, "message", "repeated", "KeyValue"),
        ("dropped_attributes_count", 4, "uint32", "optional", None),
    ]),
    ("Resource", [
        ("attributes", 1, "message", "repeated", "KeyValue"),
        ("dropped_attributes_count", 2, "uint32", "optional", None),
    ]),
    ("Status", [
        ("message", 2, "string", "optional", None),
        ("code", 3, "int32", "optional", None),
    ]),
    ("Event", [
        ("time_unix_nano", 1, "fixed64", "optional", None),
        ("name", 2, "string", "optional", None),
        ("attributes", 3, "message", "repeated", "KeyValue"),
        ("dropped_attributes_count", 4, "uint32", "optional", None),
    ]),
    ("Link", [
        ("trace_id", 1, "bytes", "optional", None),
        ("span_id", 2, "bytes", "optional", None),
        ("trace_state", 3, "string", "optional", None),
        ("attributes", 4, "message", "repeated", "KeyValue"),
        ("dropped_attributes_count", 5, "uint32", "optional", None),
    ]),
    ("Span", [
        ("trace_id", 1, "bytes", "optional", None),
        ("span_id", 2, "bytes", "optional", None),
        ("trace_state", 3, "string", "optional", None),
        ("parent_span_id", 4, "bytes", "optional", None),
        ("name", 5, "string", "optional", None),
        ("kind", 6, "int32", "optional", None),
        ("start_time_unix_nano", 7, "sfixed64", "optional", None),
        ("end_time_unix_nano", 8, "sfixed64", "optional", None),
        ("attributes", 9, "message", "repeated", "KeyValue"),
        ("dropped_attributes_count", 10, "uint32", "optional", None),
        ("events", 11, "message", "repeated", "Event"),
        ("dropped_events_count", 12, "uint32", "optional", None),
        ("links", 13, "message", "repeated", "Link"),
        ("dropped_links_count", 14, "uint32", "optional", None),
        ("status", 15, "message", "optional", "Status"),
    ]),
    ("ScopeSpans", [
        ("scope", 1, "message", "optional", "InstrumentationScope"),
        ("spans", 2, "message", "repeated", "Span"),
        ("schema_url", 3, "string", "optional", None),
    ]),
    ("ResourceSpans", [
        ("resource", 1, "message", "optional", "Resource"),
        ("scope_spans", 2, "message", "repeated", "ScopeSpans"),
        ("schema_url", 3, "string", "optional", None),
    ]),
    ("ExportTraceServiceRequest", [
        ("resource_spans", 1, "message", "repeated", "ResourceSpans"),
    ]),
)


def _file_descriptor():
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto(
        name="tracemill_otlp_trace.proto", package=_PROTO_PACKAGE, syntax="proto3"
    )
    FDP = descriptor_pb2.FieldDescriptorProto
    for message_name, fields in _MESSAGES:
        message = fdp.message_type.add(name=message_name)
        if message_name == "AnyValue":
            # All arms of AnyValue form the one-of named "value".
            message.oneof_decl.add(name="value")
        for name, number, kind, label, type_name in fields:
            field = message.field.add(name=name, number=number, json_name=name)
            if message_name == "AnyValue":
                field.oneof_index = 0
            field.type = getattr(FDP, f"TYPE_{kind.upper()}")
            field.label = FDP.LABEL_REPEATED if label == "repeated" else FDP.LABEL_OPTIONAL
            if type_name:
                field.type_name = f".{_PROTO_PACKAGE}.{type_name}"
    return fdp


def request_class():
    """The ``ExportTraceServiceRequest`` message class.

    The descriptor is registered once per process in protobuf's default pool,
    which also caches the generated class.
    """
    from google.protobuf import descriptor_pool, message_factory

    pool = descriptor_pool.Default()
    full_name = f"{_PROTO_PACKAGE}.ExportTraceServiceRequest"
    try:
        descriptor = pool.FindMessageTypeByName(full_name)
    except KeyError:
        pool.Add(_file_descriptor())
        descriptor = pool.FindMessageTypeByName(full_name)
    return message_factory.GetMessageClass(descriptor)


_VALUE_TYPE = pa.struct(
    [
        ("string_value", pa.string()),
        ("bool_value", pa.bool_()),
        ("int_value", pa.int64()),
        ("double_value", pa.float64()),
    ]
)


def _decode_batch(values: pa.Array, attribute_keys: Sequence[tuple[str, str]] | None = None) -> pa.Array:
    """Parse payloads into a struct array of ``decode_error`` and ``resource_spans``.

    With ``attribute_keys`` each span carries one column per key instead of its
    attribute list: the value of the last entry with that key, ``''`` for a
    non-string value, null when absent.
    """
    from google.protobuf.message import DecodeError

    cls = request_class()
    errors: list[str | None] = []
    record_offsets = [0]  # into resources
    resource_offsets = [0]  # into scopes
    scope_offsets = [0]  # into spans
    span_attr_offsets = [0]  # into attributes
    trace_ids: list[bytes] = []
    span_ids: list[bytes] = []
    parent_ids: list[bytes] = []
    names: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    keys: list[str] = []
    strings: list[str | None] = []
    bools: list[bool | None] = []
    ints: list[int | None] = []
    doubles: list[float | None] = []
    wanted = None if attribute_keys is None else {key: i for i, (key, _) in enumerate(attribute_keys)}
    picked: list[list[str | None]] = [[] for _ in (attribute_keys or ())]

    for raw in values.to_pylist():
        if raw is None:
            errors.append(NULL_VALUE)
            record_offsets.append(record_offsets[-1])
            continue
        request = cls()
        try:
            request.ParseFromString(raw)
        except (DecodeError, ValueError, RuntimeError):
            errors.append(UNDECODABLE)
            record_offsets.append(record_offsets[-1])
            continue
        errors.append(None)
        n_resources = 0
        for resource in request.resource_spans:
            n_resources += 1
            n_scopes = 0
            for scope in resource.scope_spans:
                n_scopes += 1
                n_spans = 0
                for span in scope.spans:
                    n_spans += 1
                    trace_ids.append(span.trace_id)
                    span_ids.append(span.span_id)
                    parent_ids.append(span.parent_span_id)
                    names.append(span.name)
                    starts.append(span.start_time_unix_nano)
                    ends.append(span.end_time_unix_nano)
                    if wanted is not None:
                        found: list[str | None] = [None] * len(picked)
                        for kv in span.attributes:
                            i = wanted.get(kv.key)
                            if i is not None:
                                v = kv.value
                                found[i] = v.string_value if v.WhichOneof("value") == "string_value" else ""
                        for column, value in zip(picked, found):
                            column.append(value)
                        continue
                    n_attrs = 0
                    for kv in span.attributes:
                        n_attrs += 1
                        keys.append(kv.key)
                        v = kv.value
                        arm = v.WhichOneof("value")
                        strings.append(v.string_value if arm == "string_value" else None)
                        bools.append(v.bool_value if arm == "bool_value" else None)
                        ints.append(v.int_value if arm == "int_value" else None)
                        doubles.append(v.double_value if arm == "double_value" else None)
                    span_attr_offsets.append(span_attr_offsets[-1] + n_attrs)
                scope_offsets.append(scope_offsets[-1] + n_spans)
            resource_offsets.append(resource_offsets[-1] + n_scopes)
        record_offsets.append(record_offsets[-1] + n_resources)

    span_columns = [
        pa.array(trace_ids, pa.binary()),
        pa.array(span_ids, pa.binary()),
        pa.array(parent_ids, pa.binary()),
        pa.array(names, pa.string()),
        pa.array(starts, pa.int64()),
        pa.array(ends, pa.int64()),
    ]
    span_names = ["trace_id", "span_id", "parent_span_id", "name", "start_ns", "end_ns"]
    if attribute_keys is not None:
        span_columns += [pa.array(column, pa.string()) for column in picked]
        span_names += [name for _, name in attribute_keys]
    else:
        value_struct = pa.StructArray.from_arrays(
            [
                pa.array(strings, pa.string()),
                pa.array(bools, pa.bool_()),
                pa.array(ints, pa.int64()),
                pa.array(doubles, pa.float64()),
            ],
            fields=list(_VALUE_TYPE),
        )
        attr_struct = pa.StructArray.from_arrays(
            [pa.array(keys, pa.string()), value_struct], names=["key", "value"]
        )
        span_columns.append(pa.ListArray.from_arrays(pa.array(span_attr_offsets, pa.int32()), attr_struct))
        span_names.append("attributes")
    spans = pa.StructArray.from_arrays(span_columns, names=span_names)
    scope_list = pa.ListArray.from_arrays(pa.array(scope_offsets, pa.int32()), spans)
    scopes = pa.StructArray.from_arrays([scope_list], names=["spans"])
    resource_list = pa.ListArray.from_arrays(pa.array(resource_offsets, pa.int32()), scopes)
    resources = pa.StructArray.from_arrays([resource_list], names=["scope_spans"])
    requests = pa.ListArray.from_arrays(pa.array(record_offsets, pa.int32()), resources)
    return pa.StructArray.from_arrays(
        [pa.array(errors, pa.string()), requests], names=["decode_error", "resource_spans"]
    )


def _slices(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of records with about ``SLICE_BYTES`` of payload, one record at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, done = 0, 0
    while start < len(values):
        end = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        end = min(end, start + 1000)  # records without a payload take room, too
        yield start, end - start
        start, done = end, int(ends[end - 1])


def decode_requests(records: DataFrame, attribute_keys: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """``REQUESTS`` from ``records`` with topic, partition, offset, arrival_ts and value, one row each.

    ``decode_error`` is ``'null_value'`` for a null payload, ``'undecodable'``
    when the bytes do not parse as a trace request, and null otherwise. An empty
    payload is a valid request without spans. ``value`` is kept only where
    decoding failed. With ``attribute_keys`` the decoder narrows its output:
    spans carry only those attributes, as columns (see ``requests_type``), so
    attribute lists never leave Python.
    """
    keys = None if attribute_keys is None else tuple(attribute_keys)
    envelope = ["topic", "partition", "offset", "arrival_ts"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, size in _slices(batch["value"]):
                part = batch.slice(start, size)
                error, spans = _decode_batch(part["value"], keys).flatten()
                failed = part["value"].take(pa.array(np.arange(size), mask=error.is_null().to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in envelope), error, failed, spans],
                    names=[*envelope, "decode_error", "value", "resource_spans"],
                )

    return records.select(*envelope, "value").mapInArrow(decode, REQUESTS if keys is None else requests_type(keys))


# Ship this module's code with the function, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
