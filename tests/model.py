"""A plain-Python model of message unpacking and the page rules.

It reads messages one at a time with the standard ``json`` module and
applies the rules literally, so it shares no code or approach with the
Spark jobs it checks. Only suitable for small tables.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)
INT_MAX = 2**31 - 1
INT_MIN = -(2**31)

_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
_JAVA_TRIM = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")
_INTEGER = re.compile(r"[+-]?[0-9]+")
MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


def loads(text: str):
    return json.loads(text, parse_float=Decimal, parse_constant=_reject_constant)


def split_lines(message: str) -> list[str]:
    out = []
    for line in message.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if _BLANK.fullmatch(line):
            continue
        out.append(line)
    return out


def decode(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def assess(message: str | None):
    """(reason or None, list of line objects)."""
    if message is None:
        return "no_text", []
    objs = []
    for line in split_lines(message):
        try:
            o = loads(line)
        except (ValueError, RecursionError):
            return "bad_json", []
        if not isinstance(o, dict):
            return "bad_json", []
        objs.append(o)
    for o in objs:
        for k in ("transaction", "span", "error", "metadata", "extra"):
            if k in o and o[k] is not None and not isinstance(o[k], dict):
                return "bad_record", objs
    for o in objs:
        if "logTime" in o:
            v = o["logTime"]
            if v is None:
                continue
            if isinstance(v, bool) or not isinstance(v, int) or not (LONG_MIN <= v <= LONG_MAX):
                return "bad_log_time", objs
    return None, objs


def context(objs):
    ctx = {"metadata": {}, "extra": {}, "logTime": None}
    for o in objs:
        for k in ("metadata", "extra", "logTime"):
            if k in o:
                ctx[k] = o[k]
    return ctx


def records(objs, kind):
    return [o[kind] for o in objs if kind in o]


def at_path(doc, keys):
    cur = doc
    for k in keys:
        if not isinstance(cur, dict) or k not in cur:
            return MISSING
        cur = cur[k]
    return cur


def as_text(v, default=""):
    if v is MISSING or v is None:
        return default
    if isinstance(v, str):
        return v
    return json.dumps(v, default=str)


def _number_to_long(v, lo, hi, default, integer_rule):
    if isinstance(v, int):
        if lo == LONG_MIN:
            return max(lo, min(hi, v))
        return v if lo <= v <= hi else default
    d = Decimal(v)
    if d.is_nan():
        return default
    t = int(d)  # toward zero
    return max(lo, min(hi, t))


def as_long(v, default=0, lo=LONG_MIN, hi=LONG_MAX):
    if v is MISSING or v is None:
        return default
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return default
    if isinstance(v, (int, Decimal, float)):
        return _number_to_long(v, lo, hi, default, True)
    if isinstance(v, str):
        t = _JAVA_TRIM.sub("", v)
        if t == "":
            return 0
        if _INTEGER.fullmatch(t):
            n = int(t)
            return n if lo <= n <= hi else default
        return default
    return default


def as_int(v, default=0):
    return as_long(v, default, INT_MIN, INT_MAX)


def as_double(v, default=0.0):
    if v is MISSING or v is None:
        return default
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return default
    if isinstance(v, (int, Decimal, float)):
        return float(v)
    if isinstance(v, str):
        t = _JAVA_TRIM.sub("", v)
        if t == "":
            return 0.0
        try:
            return float(t)
        except ValueError:
            return default
    return default


def flat(objs):
    """Flat transaction rows (pos, type, session, page, url, duration, logTime, browserTime, page_json)."""
    ctx = context(objs)
    extra = ctx["extra"]
    lt = ctx["logTime"]
    out = []
    for pos, t in enumerate(records(objs, "transaction")):
        page = at_path(extra, ["currentPage"])
        out.append(
            dict(
                pos=pos,
                transactionType=as_text(at_path(t, ["type"])),
                sessionId=as_text(at_path(extra, ["session", "id"])),
                pageId=as_text(at_path(extra, ["currentPage", "id"])),
                pageUrl=as_text(at_path(extra, ["currentPage", "url"])),
                duration=as_long(at_path(t, ["duration"])),
                logTime=lt,
                browserTime=as_long(at_path(t, ["session"])),
                page=None if page is MISSING or page is None else page,
            )
        )
    return out


def topic_records(rows):
    """Distinct records by (topic, partition, offset) from raw table rows."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def slow_alerts(rows, order_key, threshold=200, within=60000, length=3):
    """Brute force: per page, sort, test every window of ``length`` rows."""
    pages = {}
    for r in rows:
        pages.setdefault(r["pageId"], []).append(r)
    out = []
    for seq in pages.values():
        seq.sort(key=order_key)
        for i in range(length - 1, len(seq)):
            run = seq[i - length + 1 : i + 1]
            if all(x["duration"] > threshold for x in run) and run[-1]["logTime"] - run[0]["logTime"] < within:
                out.append((run[-1], run[0]))
    return out


def document(ctx, transaction):
    return {
        "metadata": ctx["metadata"],
        "extra": ctx["extra"],
        "processor": {"event": "transaction"},
        "logTime": ctx["logTime"],
        "transaction": transaction,
    }


def merged(ctx, body, kind):
    out = {k: v for k, v in body.items() if k not in ("metadata", "extra", "logTime", "processor")}
    out.update(metadata=ctx["metadata"], extra=ctx["extra"], logTime=ctx["logTime"], processor={"event": kind})
    return out


def subtree(doc, keys):
    v = at_path(doc, keys)
    return None if v is MISSING else v


def set_in(doc, keys, value):
    """Set a path, creating or replacing non-object parents."""
    cur = doc
    for k in keys[:-1]:
        nxt = cur.get(k, MISSING)
        if not isinstance(nxt, dict):
            nxt = {}
            cur[k] = nxt
        cur = nxt
    cur[keys[-1]] = value
    return doc
