"""Column expressions shared by the operators. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracemill.config import BLANK_PATTERN, UNKNOWN_CLASS, UNKNOWN_METHOD, UNKNOWN_PACKAGE
from tracemill.schemas import ATTRIBUTES


def is_blank(c: Column) -> Column:
    """True when ``c`` is empty or made only of white space and separators.

    Null propagates; callers decide what a missing value means.
    """
    return c.rlike(BLANK_PATTERN)


def not_blank(c: Column) -> Column:
    """True for a present, non-blank string; null and blank give false."""
    return F.coalesce(~is_blank(c), F.lit(False))


def attribute_lookup(attributes: Column, keys: Sequence[tuple[str, str]]) -> Column:
    """Read several keys from an attribute list in a single pass.

    Returns a struct with one nullable string field per ``(key, field)`` pair.
    A field holds the value of the last entry with exactly that key: its string
    arm, or ``''`` when the entry carries another type. It is null only when no
    entry has the key. A null list has no entries.
    """
    init = F.struct(*[F.lit(None).cast("string").alias(name) for _, name in keys])

    def step(acc: Column, entry: Column) -> Column:
        value = F.coalesce(entry["value"]["string_value"], F.lit(""))
        return F.struct(
            *[
                F.when(entry["key"] == F.lit(key), value).otherwise(acc[name]).alias(name)
                for key, name in keys
            ]
        )

    entries = F.coalesce(attributes, F.array().cast(ATTRIBUTES))
    return F.aggregate(entries, init, step)


def qualified_name(name: Column) -> Column:
    """Pad a span name to ``package.Class.method`` by its number of dots."""
    n = F.coalesce(name, F.lit(""))
    dots = F.length(n) - F.length(F.regexp_replace(n, r"\.", ""))
    return (
        F.when(F.length(n) == 0, F.lit(f"{UNKNOWN_PACKAGE}.{UNKNOWN_CLASS}.{UNKNOWN_METHOD}"))
        .when(dots == 0, F.concat(F.lit(f"{UNKNOWN_PACKAGE}.{UNKNOWN_CLASS}."), n))
        .when(dots == 1, F.concat(F.lit(f"{UNKNOWN_PACKAGE}."), n))
        .otherwise(n)
    )


def operation_name(namespace: Column, function: Column, java_fqn: Column, name_fqn: Column) -> Column:
    """Pick the operation name by presence: code attributes, then java.fqn, then the name."""
    return (
        F.when(namespace.isNotNull() & function.isNotNull(), F.concat(namespace, F.lit("."), function))
        .when(java_fqn.isNotNull(), java_fqn)
        .otherwise(name_fqn)
    )


def operation_is_valid(fqn: Column) -> Column:
    """At least three dot-separated parts, the first three non-blank."""
    parts = F.split(F.coalesce(fqn, F.lit("")), r"\.", -1)
    return (F.size(parts) >= 3) & F.forall(F.slice(parts, 1, 3), lambda p: not_blank(p))


def hex_prefix(raw: Column, length: int) -> Column:
    """Lowercase hex of the first ``length`` bytes; null when fewer bytes exist."""
    b = F.coalesce(raw, F.lit(b"").cast("binary"))
    return F.when(F.octet_length(b) >= length, F.lower(F.hex(F.substring(b, 1, length))))


def parent_hex(raw: Column, length: int) -> Column:
    """As ``hex_prefix``, but an empty parent (a root span) gives ``''``."""
    b = F.coalesce(raw, F.lit(b"").cast("binary"))
    return F.when(F.octet_length(b) == 0, F.lit("")).otherwise(hex_prefix(b, length))


def nanos_to_millis(column_name: str) -> Column:
    """Epoch nanoseconds to milliseconds in exact integer arithmetic, truncated toward zero.

    A null time reads as 0. Division by ``/`` would go through a double and
    round the last digit, so ``div`` is used.
    """
    return F.expr(f"coalesce(`{column_name}`, 0L) div 1000000L")


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose condition is false or null, else null."""
    out = None
    for reason, ok in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")
