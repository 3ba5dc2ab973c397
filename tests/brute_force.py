"""Plain-Python statements of the message rules, used as brute-force checks.

They parse every payload with the standard ``json`` module, row by row, and
share no code with the library.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

TOPIC = re.compile(r"signalk/delta/[^/]+")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?")
POSITION = "navigation.position"


def parse_ts_ms(s) -> int | None:
    """Epoch milliseconds (truncated) of an ISO-8601 text, or None."""
    if not isinstance(s, str) or not ISO.fullmatch(s):
        return None
    m = re.match(r"(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)", s)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    try:
        dt = datetime.fromisoformat(base)
    except ValueError:
        return None
    if zone in ("", "Z"):
        dt = dt.replace(tzinfo=timezone.utc)
    else:
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 23 or mm > 59:
            return None
        dt = dt.replace(tzinfo=timezone.utc)
        dt = dt.fromtimestamp(dt.timestamp() - sign * (hh * 3600 + mm * 60), tz=timezone.utc)
    micros = int(frac[1:7].ljust(6, "0")) if frac else 0
    return (int(dt.timestamp()) * 1_000_000 + micros) // 1000


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def valid_delta(d) -> bool:
    if not isinstance(d, dict) or not isinstance(d.get("updates"), list):
        return False
    for u in d["updates"]:
        if not isinstance(u, dict) or not isinstance(u.get("values"), list) or parse_ts_ms(u.get("timestamp")) is None:
            return False
    return True


def classify(topic: str, payload: str):
    """None for non-telemetry topics; else (accepted, delta or None, resolved context or None)."""
    if not TOPIC.fullmatch(topic):
        return None
    try:
        d = json.loads(payload)
    except (ValueError, RecursionError):
        return (False, None, None)
    if not valid_delta(d):
        return (False, None, None)
    ctx = d.get("context")
    if ctx is None or ctx in ("self", "vessels.self"):
        ctx = "vessels." + topic[len("signalk/delta/"):]
    ok = isinstance(ctx, str) and topic == "signalk/delta/" + ctx[8:]
    return (ok, d, ctx)


def strip(ctx: str) -> str:
    return ctx[8:] if ctx.startswith("vessels.") else ctx


def flat_values(d: dict, ctx: str):
    """(update_idx, value_idx, context, ts_ms, source_ref, path, value) for every value."""
    for ui, u in enumerate(d["updates"]):
        ts = parse_ts_ms(u.get("timestamp"))
        src = u.get("$source")
        for vi, v in enumerate(u["values"]):
            path = v.get("path") if isinstance(v, dict) else None
            value = v.get("value") if isinstance(v, dict) else None
            yield ui, vi, strip(ctx), ts, src, path, value


def trackpoint(path, value):
    if path != POSITION or not isinstance(value, dict):
        return None
    lat, lng = value.get("latitude"), value.get("longitude")
    if is_number(lat) and is_number(lng):
        return float(lat), float(lng)
    return None


def reading(path, value):
    if path is None or path == POSITION or not is_number(value):
        return None
    return float(value)
