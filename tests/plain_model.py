"""Plain-Python statements of the decoding rules, used as brute-force checks of the Spark jobs."""

import datetime as dt
import json
import math
import re

FIELDS = [
    "record_id", "product_id", "product_name", "category", "price_rub", "stock",
    "seller_rating", "timestamp", "marketplace", "session_id", "user_region", "data_quality",
]
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def scrub(value: bytes) -> bytes:
    return value.decode("utf-8", errors="ignore").encode("utf-8")


def _reject_constant(_):
    raise ValueError("not JSON")


def parse_object(text: str):
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _int32(v):
    if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
        return v
    return None


def _ts(v):
    if isinstance(v, str) and _ISO.match(v):
        try:
            return dt.datetime.fromisoformat(v)
        except ValueError:
            return None
    return None


def decode(value):
    """(twelve typed fields, well_formed) of one message value."""
    if value is None:
        return [None] * 12, False
    obj = parse_object(scrub(bytes(value)).decode("utf-8"))
    if obj is None:
        return [None] * 12, False
    out = []
    for f in FIELDS:
        v = obj.get(f)
        if f in ("price_rub", "stock"):
            out.append(_int32(v))
        elif f == "seller_rating":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(float(v) if ok and not math.isinf(float(v)) else None)
        elif f == "timestamp":
            out.append(_ts(v))
        else:
            out.append(v if isinstance(v, str) else None)
    return out, True


def decode_full(value):
    """Decoded fields plus the raw facts content rules look at."""
    fields, ok = decode(value)
    out = dict(zip(FIELDS, fields))
    out["well_formed"] = ok
    out["keys"] = None
    out["price_raw"] = None
    out["timestamp_text"] = None
    if ok:
        obj = parse_object(scrub(bytes(value)).decode("utf-8"))
        out["keys"] = set(obj)
        p = obj.get("price_rub")
        out["price_raw"] = float(p) if isinstance(p, (int, float)) and not isinstance(p, bool) else None
        t = obj.get("timestamp")
        out["timestamp_text"] = t if isinstance(t, str) else None
    return out


def distinct_messages(rows):
    """rows of the topic table -> one dict per distinct message, decoded."""
    seen = {}
    for r in rows:
        key = (r["topic"], r["kafka_partition"], r["msg_offset"])
        if key in seen:
            continue
        d = decode_full(r["msg_value"])
        d.update(r)
        seen[key] = d
    return list(seen.values())


def normalise(rows, digits=6):
    """Rows as a sorted list of tuples, floats rounded, for order-free comparison."""
    def norm(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, (bytearray, memoryview)):
            return bytes(v)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))
