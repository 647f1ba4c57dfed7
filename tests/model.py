"""A plain-Python restatement of the span and token rules, row by row.

Tests compare the Spark jobs with this model on small tables. It is written
independently of the library: its own Avro reader, attribute lookup and rules.
"""

from __future__ import annotations

import datetime as dt
import io

import pyarrow.parquet as pq

KEYS = [
    "landscape.token.id", "landscape.token.secret", "git_commit_checksum", "host",
    "host_address", "service.name", "service.instance.id", "telemetry.sdk.language",
    "code.namespace", "code.function", "java.fqn", "k8s.pod.name", "k8s.namespace.name",
    "k8s.node.name", "k8s.deployment.name",
]
DEFAULTS = {
    "landscape.token.id": "mytokenvalue",
    "landscape.token.secret": "mytokensecret",
    "git_commit_checksum": "UNKNOWN",
    "host": "UNKNOWN-HOST",
    "host_address": "0.0.0.0",
    "service.name": "UNKNOWN-APPLICATION",
    "service.instance.id": "0",
    "telemetry.sdk.language": "UNKNOWN",
    "k8s.pod.name": "",
    "k8s.namespace.name": "",
    "k8s.node.name": "",
    "k8s.deployment.name": "",
}
# The 28 blank characters: U+0009-U+000D, U+001C-U+001F and the Unicode separators.
BLANK_CHARS = set(
    [chr(c) for c in range(0x09, 0x0E)]
    + [chr(c) for c in range(0x1C, 0x20)]
    + ["\u0020", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)
assert len(BLANK_CHARS) == 28
TYPES = ["CREATED", "DELETED", "ACCESS_GRANTED", "ACCESS_REVOKED", "CLONED"]


def blank(s):
    return s is None or all(ch in BLANK_CHARS for ch in s)


def read_rows(path):
    return pq.read_table(path).to_pylist()


def utc(ts):
    if ts is not None and ts.tzinfo is not None:
        return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


# ---------------------------------------------------------------- token log


def _varint(buf: io.BytesIO):
    shift, acc = 0, 0
    for _ in range(10):
        b = buf.read(1)
        if not b:
            raise ValueError("eof")
        acc |= (b[0] & 0x7F) << shift
        if b[0] < 0x80:
            acc &= (1 << 64) - 1
            return (acc >> 1) ^ -(acc & 1)
        shift += 7
    raise ValueError("long varint")


def _string(buf):
    n = _varint(buf)
    if n < 0:
        raise ValueError("negative length")
    data = buf.read(n)
    if len(data) != n:
        raise ValueError("eof")
    return data.decode("utf-8", errors="replace")


def classify_token_record(value, token_ids):
    """(event dict or None, error kind or None)."""
    if value is None:
        return None, None
    if len(value) < 5 or value[0] != 0:
        return None, "magic"
    if int.from_bytes(value[1:5], "big") not in token_ids:
        return None, "schema_id"
    buf = io.BytesIO(value[5:])
    try:
        t = _varint(buf)
        if not 0 <= t < 5:
            raise ValueError("enum")
        tok = [_string(buf), _string(buf), _string(buf), _varint(buf), _string(buf)]
        cloned = _string(buf)
    except ValueError:
        return None, "body"
    return {
        "type": TYPES[t],
        "token": dict(zip(["value", "owner_id", "secret", "created", "alias"], tok)),
        "cloned_token": cloned,
    }, None


def decoded_token_events(tables_dir):
    schemas = read_rows(f"{tables_dir}/schema_versions.parquet")
    ids = {r["schema_id"] for r in schemas if r["subject"].startswith("token-events")}
    out, corrupt = [], []
    for r in read_rows(f"{tables_dir}/token_events.parquet"):
        event, err = classify_token_record(r["value"], ids)
        key = r["key"].decode("utf-8", errors="replace") if r["key"] is not None else None
        row = {"key": key, "partition": r["partition"], "offset": r["offset"],
               "arrival_ts": utc(r["timestamp"]), "event": event}
        if err:
            corrupt.append({**row, "error_kind": err})
        else:
            out.append(row)
    return out, corrupt


def filtered(events):
    return [e for e in events if e["event"] is None or e["event"]["type"] == "CREATED"]


def registry(events, at=None):
    """key -> latest filtered record (dict), tombstones removed."""
    latest = {}
    for e in filtered(events):
        if e["key"] is None or (at is not None and e["arrival_ts"] > at):
            continue
        order = (e["offset"], e["arrival_ts"], e["partition"])
        if e["key"] not in latest or order > latest[e["key"]][0]:
            latest[e["key"]] = (order, e)
    return {k: e for k, (_, e) in latest.items() if e["event"] is not None}


def authorized(token, secret, reg):
    e = reg.get(token)
    return e is not None and e["event"]["token"]["value"] == token and e["event"]["token"]["secret"] == secret


# ---------------------------------------------------------------- spans


def attributes(row):
    found = {}
    for a in row["attributes"] or []:
        if a is None or a["key"] not in KEYS:
            continue
        text = (a["value"] or {}).get("string_value")
        found[a["key"]] = "" if text is None else text
    return found


def qualified(name):
    name = name or ""
    dots = name.count(".")
    if name == "":
        return "unknownpkg.UnknownClass.unknownMethod"
    if dots == 0:
        return "unknownpkg.UnknownClass." + name
    if dots == 1:
        return "unknownpkg." + name
    return name


def span_fields(row):
    raw = attributes(row)
    f = {k: raw.get(k, DEFAULTS.get(k)) for k in KEYS}
    if "code.namespace" in raw and "code.function" in raw:
        op = raw["code.namespace"] + "." + raw["code.function"]
    elif "java.fqn" in raw:
        op = raw["java.fqn"]
    else:
        op = qualified(row["name"])

    def hexid(b, n):
        b = b or b""
        return b[:n].hex() if len(b) >= n else None

    parent = row["parent_span_id"] or b""
    start = row["start_ns"] or 0
    end = row["end_ns"] or 0
    return {
        "token": f["landscape.token.id"],
        "secret": f["landscape.token.secret"],
        "commit": f["git_commit_checksum"],
        "host": f["host"],
        "ip": f["host_address"],
        "app": f["service.name"],
        "instance": f["service.instance.id"],
        "language": f["telemetry.sdk.language"],
        "k8s": [f["k8s.pod.name"], f["k8s.node.name"], f["k8s.namespace.name"], f["k8s.deployment.name"]],
        "operation": op,
        "trace": hexid(row["trace_id"], 16),
        "span": hexid(row["span_id"], 8),
        "parent": "" if len(parent) == 0 else hexid(parent, 8),
        "start_ms": _trunc_div(start),
        "end_ms": _trunc_div(end),
        "start": start,
        "end": end,
    }


def _trunc_div(ns):
    q = abs(ns) // 1_000_000
    return q if ns >= 0 else -q


def reject_reason(f, reg=None, auth=None):
    """First failed rule; ``reg`` a registry dict, or ``auth`` a precomputed flag."""
    if not f["start"] > 0:
        return "start_time"
    if not f["end"] > 0:
        return "end_time"
    if blank(f["token"]):
        return "token_blank"
    if blank(f["secret"]):
        return "secret_blank"
    if auth is not None:
        if not auth:
            return "unauthorized"
    elif reg is not None and not authorized(f["token"], f["secret"], reg):
        return "unauthorized"
    if blank(f["host"]):
        return "host_name"
    if blank(f["ip"]):
        return "host_ip"
    if blank(f["app"]):
        return "app_name"
    if blank(f["language"]):
        return "app_language"
    parts = f["operation"].split(".")
    if len(parts) < 3 or any(blank(p) for p in parts[:3]):
        return "operation_name"
    if sum(1 for v in f["k8s"] if len(v) > 0) not in (0, 4):
        return "k8s_partial"
    if f["trace"] is None or f["span"] is None or f["parent"] is None:
        return "malformed_id"
    return None


def canonical(f):
    return (
        f["token"], f["commit"], f["span"], f["parent"], f["trace"], "", f["start_ms"], f["end_ms"],
        f["operation"], f["host"], f["ip"], f["app"], f["instance"], f["language"],
        f["k8s"][0], f["k8s"][1], f["k8s"][2], f["k8s"][3],
    )

