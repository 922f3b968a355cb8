"""Plain-Python versions of the decoding and ordering rules, written for
clarity rather than speed, to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math
import re

TEXT_FIELDS = ("id", "type", "wiki", "title", "user", "server_name", "comment")
INT32 = (-(2**31), 2**31 - 1)


class Reject(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise Reject(name)


def _json_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return v


def parse_object(text):
    if text is None:
        raise Reject("null")
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constants)
    except ValueError as e:
        raise Reject(str(e))
    if not isinstance(obj, dict):
        raise Reject("not an object")
    return obj


def decode_event(text):
    """The event fields of one JSON text, or raise Reject."""
    obj = parse_object(text)
    out = {}
    for f in TEXT_FIELDS:
        v = obj.get(f)
        if isinstance(v, (dict, list)):
            raise Reject(f)
        out[f] = None if v is None else _json_text(v)
    b = obj.get("bot")
    if b is None:
        out["bot"] = False
    elif isinstance(b, bool):
        out["bot"] = b
    elif b in ("true", "false"):
        out["bot"] = b == "true"
    else:
        raise Reject("bot")
    t = obj.get("timestamp")
    if t is None:
        out["timestamp"] = 0
    elif isinstance(t, bool) or not isinstance(t, (int, str)):
        raise Reject("timestamp")
    elif isinstance(t, str):
        if not re.fullmatch(r"[0-9]+", t) or int(t) >= 2**63:
            raise Reject("timestamp")
        out["timestamp"] = int(t)
    else:
        if not -(2**63) <= t < 2**63:
            raise Reject("timestamp")
        out["timestamp"] = t
    length = obj.get("length")
    if length is None:
        out["length_new"] = out["length_old"] = None
    elif not isinstance(length, dict):
        raise Reject("length")
    else:
        for side in ("new", "old"):
            x = length.get(side)
            if x is None:
                out[f"length_{side}"] = None
            elif isinstance(x, bool) or not isinstance(x, int) or not INT32[0] <= x <= INT32[1]:
                raise Reject("length")
            else:
                out[f"length_{side}"] = x
    meta = obj.get("meta")
    if meta is not None and not isinstance(meta, dict):
        raise Reject("meta")
    return out


def decode_bytes(value):
    if value is None:
        raise Reject("null")
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        raise Reject("utf8")
    return decode_event(text)


def line_candidate(value):
    if value.startswith("data:"):
        return value[5:].strip("".join(chr(c) for c in range(0x21)))
    return value


def throttle(times, interval):
    """Indexes of the passed items of sorted ``times``."""
    out, last = [], None
    for i, t in enumerate(times):
        if last is None or t >= last + interval:
            out.append(i)
            last = t
    return out


def one_decimal(x):
    from decimal import ROUND_HALF_UP, Decimal

    return str(Decimal(x).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b
