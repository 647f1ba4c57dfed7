"""Avro binary encoding of flat records (strings, longs, enum ordinals).

Spans and token events hold only strings, longs and one enum, so an Avro body
is a run of zigzag varints and length-prefixed UTF-8 bytes. Spark has no
varint primitive: written as column expressions, each varint becomes dozens of
shift, hex and concat nodes per field, which compiles slowly and runs at about
100 microseconds per 18-field row. The encoder here is instead a scalar Arrow
UDF that encodes a whole Arrow batch with vectorized NumPy: varints for all
rows at once, and string bytes copied by one gather per field.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_VARINT_MAX = 10


def frame_header(schema_id: int) -> bytes:
    """The 5-byte frame header: magic byte 0x00 and the big-endian schema id."""
    return b"\x00" + (schema_id & 0xFFFFFFFF).to_bytes(4, "big")


def enum_ordinal(value: Column, symbols: tuple[str, ...]) -> Column:
    """Ordinal of an enum symbol, which Avro writes as a long."""
    return F.array_position(F.array(*[F.lit(s) for s in symbols]), value) - F.lit(1)


def zigzag_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zigzag varints of int64 ``values``: a (rows, 10) byte matrix and the byte count per row."""
    v = values.astype(np.int64)
    u = (v.view(np.uint64) << np.uint64(1)) ^ (v >> np.int64(63)).view(np.uint64)
    out = np.zeros((len(v), _VARINT_MAX), dtype=np.uint8)
    lengths = np.ones(len(v), dtype=np.int64)
    rest = u.copy()
    for j in range(_VARINT_MAX):
        group = (rest & np.uint64(0x7F)).astype(np.uint8)
        rest >>= np.uint64(7)
        more = rest != 0
        out[:, j] = group | (more.astype(np.uint8) << np.uint8(7))
        lengths += more
        if not more.any():
            break
    return out, lengths


def _utf8_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (rows + 1) and data bytes of a string or binary array."""
    arr = arr.cast(pa.large_binary())
    n = len(arr)
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64)[arr.offset : arr.offset + n + 1]
    data_buffer = arr.buffers()[2]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    return offsets, data


def _scatter_runs(buf: np.ndarray, dest_starts: np.ndarray, src: np.ndarray, src_starts: np.ndarray, lengths: np.ndarray) -> None:
    """Copy run i of ``lengths[i]`` bytes from ``src[src_starts[i]:]`` to ``buf[dest_starts[i]:]``."""
    total = int(lengths.sum())
    if total == 0:
        return
    run_starts = np.cumsum(lengths) - lengths
    within = np.arange(total, dtype=np.int64) - np.repeat(run_starts, lengths)
    buf[np.repeat(dest_starts, lengths) + within] = src[np.repeat(src_starts, lengths) + within]


def encode_batch(arrays: Sequence[pa.Array], kinds: Sequence[str], header: bytes) -> pa.Array:
    """Encode one Arrow batch of records; a row with any null field encodes to null."""
    n = len(arrays[0])
    total = np.full(n, len(header), dtype=np.int64)
    valid = np.ones(n, dtype=bool)
    fields = []
    for arr, kind in zip(arrays, kinds):
        valid &= ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        if kind == "long":
            values = np.asarray(arr.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            var, var_len = zigzag_varints(values)
            fields.append((var, var_len, None, None, None))
            total += var_len
        else:
            offsets, data = _utf8_parts(arr)
            lengths = offsets[1:] - offsets[:-1]
            var, var_len = zigzag_varints(lengths)
            fields.append((var, var_len, data, offsets[:-1], lengths))
            total += var_len + lengths
    total = np.where(valid, total, 0)
    out_offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(total, out=out_offsets[1:])
    buf = np.empty(int(out_offsets[-1]), dtype=np.uint8)
    pos = out_offsets[:-1].copy()
    rows = np.flatnonzero(valid)
    header_bytes = np.frombuffer(header, dtype=np.uint8)
    if len(header_bytes):
        buf[(pos[rows][:, None] + np.arange(len(header_bytes))).ravel()] = np.tile(header_bytes, len(rows))
    pos += len(header_bytes)
    for var, var_len, data, src_starts, lengths in fields:
        for j in range(_VARINT_MAX):
            sel = rows[var_len[rows] > j]
            if len(sel) == 0:
                break
            buf[pos[sel] + j] = var[sel, j]
        pos += var_len
        if data is not None:
            _scatter_runs(buf, pos[rows], data, src_starts[rows], lengths[rows])
            pos += lengths
    return _with_nulls(out_offsets, buf, pa.array(~valid))


def _with_nulls(offsets: np.ndarray, buf: np.ndarray, mask: pa.Array) -> pa.Array:
    binary = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(buf)]
    )
    return pc.if_else(mask, pa.scalar(None, pa.large_binary()), binary).cast(pa.binary())


def encode_record(columns: Sequence[Column], kinds: Sequence[str], header: bytes = b"") -> Column:
    """Column of Avro-encoded records: ``header`` then each column as a long or a string.

    ``kinds`` holds ``'long'`` or ``'string'`` per column, in record order.
    """
    kinds = list(kinds)

    def encode(*arrays: pa.Array) -> pa.Array:
        return encode_batch(arrays, kinds, header)

    return F.arrow_udf(encode, "binary")(*columns)


# Ship this module's code with the function, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
