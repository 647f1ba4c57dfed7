"""Authorization of spans against the token registry.

A span is authorized when its (filled) token equals a registry key, equals
that entry's token value, and its secret equals the entry's secret, all
compared exactly. The registry is a dimension: one row per tenant key. It is
broadcast only after its row count is checked against a bound; a larger
registry joins through a shuffle on the token, where adaptive execution splits
the partitions of dominant tenants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.config import DEFAULT_BROADCAST_MAX_BYTES, DEFAULT_BROADCAST_MAX_ROWS
from tracemill.functions.columns import not_blank
from tracemill.operators.common import snapshot

AUTHORIZED = "authorized"


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Store the small side of a join once; mark it for broadcast only within the bounds.

    The stored table is measured (rows, and bytes of its string and binary
    values) in one aggregate, so the check holds for the rows actually
    broadcast; beyond either bound the join shuffles instead. Storing also
    hides the side's filters from constraint inference, which would otherwise
    copy them (with the attribute lookup they depend on) onto the large side.
    """
    stored = snapshot(df)
    widths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        for f in stored.schema.fields
        if isinstance(f.dataType, (T.StringType, T.BinaryType))
    ]
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    size = stored.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes + F.lit(16)), F.lit(0)).alias("bytes")
    ).first()
    fits = size["rows"] <= max_rows and size["bytes"] <= max_bytes
    return F.broadcast(stored) if fits else stored


def _usable_token() -> Column:
    """The entry's key when it can authorize a span, else null (which matches nothing).

    An entry authorizes only when its value equals its key and key and secret
    are non-blank. A span with a blank token or secret could only equal an
    entry with the same blank value, so nulling such entries here is the same
    as requiring non-blank span credentials. It is a projection rather than a
    filter on purpose: a filter would be inferred onto the span side through
    the join equality and re-evaluate the attribute lookup there.
    """
    ok = (F.col("value") == F.col("key")) & not_blank(F.col("key")) & not_blank(F.col("secret"))
    return F.when(ok, F.col("key"))


def live_credentials(registry: DataFrame) -> DataFrame:
    """(token, secret) pairs that authorize a span; unusable entries have a null token."""
    return registry.select(_usable_token().alias("_auth_token"), F.col("secret").alias("_auth_secret"))


def live_tokens(registry: DataFrame) -> DataFrame:
    """Tokens that are registered, whatever the secret."""
    return registry.where(F.col("value") == F.col("key")).select(F.col("key").alias("_known_token"))


def _credential_condition(spans: DataFrame, creds: DataFrame) -> Column:
    return (spans["landscape_token"] == creds["_auth_token"]) & (
        spans["secret"] == creds["_auth_secret"]
    )


@dataclass(frozen=True)
class CredentialLookup:
    """The stored, size-checked small side of the authorization join.

    ``side`` holds usable (token, secret) pairs, plus their validity interval
    when ``as_of`` is set. Intervals that lie within one day then stand in
    ``within_day``, with that day. Prepare it once and apply it to every span
    table of a run.
    """

    side: DataFrame
    as_of: bool
    within_day: DataFrame | None = None


def _day(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 86_400)


def prepare_lookup(
    registry: DataFrame | None = None,
    intervals: DataFrame | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> CredentialLookup | None:
    """Build the lookup from a registry, or from validity intervals for as-of judging."""
    if intervals is not None:
        live = intervals.select(
            _usable_token().alias("_auth_token"),
            F.col("secret").alias("_auth_secret"),
            F.col("valid_from").alias("_from"),
            F.col("valid_to").alias("_to"),
        )
        day = F.when(_day(F.col("_from")) == _day(F.col("_to")), _day(F.col("_from")))
        live = snapshot(live.withColumn("_day", day))
        longer, shorter = live.where(F.col("_day").isNull()).drop("_day"), live.where(F.col("_day").isNotNull())
        return CredentialLookup(bounded_broadcast(longer, broadcast_max_rows), True, bounded_broadcast(shorter, broadcast_max_rows))
    if registry is not None:
        return CredentialLookup(bounded_broadcast(live_credentials(registry), broadcast_max_rows), as_of=False)
    return None


def apply_lookup(fields: DataFrame, lookup: CredentialLookup) -> DataFrame:
    """Add a boolean ``authorized`` column to a table with filled credentials.

    Registry keys are unique and one key's intervals do not overlap, so each
    span matches at most one row and the left joins never multiply spans. The
    as-of form joins on (token, secret) with the time range as a residual
    condition, and on the day, too, for intervals within one day. A span so
    meets the intervals of its own day and at most one for each midnight of
    its token's history, however often the token changed.
    """

    def matched(spans: DataFrame, side: DataFrame, name: str) -> DataFrame:
        cond = _credential_condition(spans, side)
        if lookup.as_of:
            arrival = spans["arrival_ts"]
            cond = cond & (arrival >= side["_from"]) & (side["_to"].isNull() | (arrival < side["_to"]))
        if "_day" in side.columns:
            cond = cond & (_day(arrival) == side["_day"])
        return spans.join(side, cond, "left").withColumn(name, F.col("_auth_token").isNotNull()).drop(*side.columns)

    joined = matched(fields, lookup.side, AUTHORIZED)
    if lookup.within_day is None:
        return joined
    return matched(joined, lookup.within_day, "_within_day").withColumn(AUTHORIZED, F.col(AUTHORIZED) | F.col("_within_day")).drop("_within_day")


def with_authorization(
    fields: DataFrame, registry: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Add ``authorized`` judged against the current registry."""
    return apply_lookup(fields, prepare_lookup(registry=registry, broadcast_max_rows=broadcast_max_rows))


def authorized_spans(
    fields: DataFrame, registry: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Keep spans with non-blank credentials that match a live registry entry."""
    creds = bounded_broadcast(live_credentials(registry), broadcast_max_rows)
    return fields.join(creds, _credential_condition(fields, creds), "left_semi")


def known_token_spans(
    fields: DataFrame, registry: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Keep spans whose token is registered; the secret is not consulted."""
    tokens = bounded_broadcast(live_tokens(registry), broadcast_max_rows)
    return fields.join(tokens, fields["landscape_token"] == tokens["_known_token"], "left_semi")


def unknown_token_spans(
    fields: DataFrame, registry: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """The complement of ``known_token_spans``."""
    tokens = bounded_broadcast(live_tokens(registry), broadcast_max_rows)
    return fields.join(tokens, fields["landscape_token"] == tokens["_known_token"], "left_anti")


def with_authorization_asof(
    fields: DataFrame, intervals: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Add ``authorized`` judged against the registry as of each span's ``arrival_ts``.

    ``intervals`` comes from ``token_validity_intervals``.
    """
    return apply_lookup(fields, prepare_lookup(intervals=intervals, broadcast_max_rows=broadcast_max_rows))


def with_unauthorized_cause(spans: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``cause``: why spans that failed the lookup at their arrival have no valid credentials.

    ``outdated`` if their secret was replaced or deleted before, ``early`` if it was
    registered only later, ``wrong_secret`` if the token never had it, ``unknown_token``
    if the token was never registered. The history of a token and secret is
    reduced to its first end and last start, so both joins meet at most one row a span.
    """
    known = intervals.where(F.col("value") == F.col("key")).groupBy(F.col("key").alias("_token"), F.col("secret").alias("_secret")).agg(
        F.min("valid_to").alias("_ended"), F.max("valid_from").alias("_began")
    )
    secrets = bounded_broadcast(known)
    tokens = bounded_broadcast(known.select(F.col("_token").alias("_known_token")).distinct())
    own = (spans["landscape_token"] == secrets["_token"]) & (spans["secret"] == secrets["_secret"])
    joined = spans.join(secrets, own, "left").join(tokens, spans["landscape_token"] == tokens["_known_token"], "left")
    cause = (
        F.when(F.col("_ended") <= F.col("arrival_ts"), "outdated").when(F.col("_began") > F.col("arrival_ts"), "early")
        .when(F.col("_known_token").isNotNull(), "wrong_secret").otherwise("unknown_token")
    )
    return joined.withColumn("cause", cause).drop(*secrets.columns, *tokens.columns)
