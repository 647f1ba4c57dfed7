"""Decoding of framed Avro token events.

A framed value is the byte ``0x00``, a 4-byte big-endian schema id, then the
Avro binary body of one ``TokenEvent``. The frame header and the schema-id
check are plain column expressions; only the body, whose fields have variable
length, is read in Python (a scalar Arrow UDF over the ``value`` column).
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.config import TOKEN_EVENT_TYPES
from tracemill.schemas import TOKEN_EVENT

DECODED_BODY = T.StructType(
    [
        T.StructField("body_ok", T.BooleanType()),
        T.StructField("event", TOKEN_EVENT),
    ]
)

_MASK64 = (1 << 64) - 1


class _Truncated(ValueError):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    """Read one zigzag varint (at most 10 bytes) as a signed 64-bit integer."""
    result = 0
    shift = 0
    while True:
        if pos >= len(buf):
            raise _Truncated("varint runs past the end")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift >= 70:
            raise ValueError("varint longer than 10 bytes")
    result &= _MASK64
    return (result >> 1) ^ -(result & 1), pos


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    length, pos = _read_long(buf, pos)
    if length < 0 or pos + length > len(buf):
        raise _Truncated("string length out of range")
    return buf[pos : pos + length].decode("utf-8", errors="replace"), pos + length


def read_token_event(body: bytes) -> dict:
    """Read a ``TokenEvent`` body; trailing bytes are ignored.

    Raises ``ValueError`` when the bytes do not hold a whole event.
    """
    ordinal, pos = _read_long(body, 0)
    if not 0 <= ordinal < len(TOKEN_EVENT_TYPES):
        raise ValueError(f"enum ordinal {ordinal} out of range")
    value, pos = _read_string(body, pos)
    owner_id, pos = _read_string(body, pos)
    secret, pos = _read_string(body, pos)
    created, pos = _read_long(body, pos)
    alias, pos = _read_string(body, pos)
    cloned_token, pos = _read_string(body, pos)
    return {
        "type": TOKEN_EVENT_TYPES[ordinal],
        "token": {
            "value": value,
            "owner_id": owner_id,
            "secret": secret,
            "created": created,
            "alias": alias,
        },
        "cloned_token": cloned_token,
    }


_BODY_ARROW = pa.struct(
    [
        ("body_ok", pa.bool_()),
        (
            "event",
            pa.struct(
                [
                    ("type", pa.string()),
                    (
                        "token",
                        pa.struct(
                            [
                                ("value", pa.string()),
                                ("owner_id", pa.string()),
                                ("secret", pa.string()),
                                ("created", pa.int64()),
                                ("alias", pa.string()),
                            ]
                        ),
                    ),
                    ("cloned_token", pa.string()),
                ]
            ),
        ),
    ]
)


def _decode_bodies(values: pa.Array) -> pa.Array:
    out = []
    for raw in values.to_pylist():
        if raw is None or len(raw) < 5:
            out.append({"body_ok": None, "event": None})
            continue
        try:
            out.append({"body_ok": True, "event": read_token_event(raw[5:])})
        except ValueError:
            out.append({"body_ok": False, "event": None})
    return pa.array(out, type=_BODY_ARROW)


def decode_token_body(value: Column) -> Column:
    """Column expression reading the Avro body after the 5-byte frame header.

    Gives ``body_ok`` (null when there is no body to read) and the event.
    """
    # Non-deterministic, so filters are not pushed below it and it runs once per record.
    return F.arrow_udf(_decode_bodies, DECODED_BODY).asNondeterministic()(value)


def frame_magic_ok(value: Column) -> Column:
    """The frame starts with byte 0x00 and has room for the schema id."""
    return (F.octet_length(value) >= 5) & (F.substring(value, 1, 1) == F.lit(b"\x00"))


def frame_schema_id(value: Column) -> Column:
    """The big-endian schema id in bytes 2-5 of a frame."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")


# Ship this module's code with the function, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
