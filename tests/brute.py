"""Plain-Python restatements of what each query returns, for checking the Spark plans.

They read the Parquet tables with pyarrow and loop over rows; they are slow on purpose and
only run on small test folders.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

INVALID = object()


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _reject(_):
    raise ValueError("non-finite number")


def loads(s, **kw):
    try:
        return json.loads(s, parse_constant=_reject, **kw)
    except ValueError:
        return INVALID


def is_number(v) -> bool:
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def merchant(v):
    if isinstance(v, str):
        return v
    if is_number(v):
        return str(v)
    return None


def payment_text_fields(b):
    s = text(b)
    o = INVALID if s is None else loads(s)
    if not isinstance(o, dict):
        return None, None
    return o.get("merchant_id"), o.get("amount")


def payment_typed(b):
    s = text(b)
    o = INVALID if s is None else loads(s)
    if not isinstance(o, dict):
        return None, None, None
    a, t = o.get("amount"), o.get("timestamp")
    amount = a if isinstance(a, int) and not isinstance(a, bool) and -(2**31) <= a < 2**31 else None
    ts = t if isinstance(t, int) and not isinstance(t, bool) and -(2**63) <= t < 2**63 else None
    return merchant(o.get("merchant_id")), amount, ts


def payment_elements(b, exact=False):
    """List of (element, merchant_id, amount) or the string 'open' when undecided."""
    s = text(b)
    if s is None or s.strip(" \t\n\r\x0b\x0c") == "":
        return []
    o = loads(s, parse_float=Decimal, parse_int=Decimal) if exact else loads(s)
    if o is INVALID:
        return [(0, None, None)]
    if isinstance(o, dict):
        o = [o]
    if not isinstance(o, list) or not o:
        return "open"
    out = []
    for i, e in enumerate(o):
        if not isinstance(e, dict):
            return "open"
        a = e.get("amount")
        if exact:
            amt = None
            if is_number(a):
                if a.as_tuple().exponent < -2:
                    return "open"
                q = a.quantize(Decimal("0.01"))
                amt = q if abs(q) < Decimal(10) ** 18 else None
            m = e.get("merchant_id")
            mid = m if isinstance(m, str) else (str(int(m)) if is_number(m) and m == int(m) else None)
        else:
            amt = float(a) if is_number(a) else None
            mid = merchant(e.get("merchant_id"))
        out.append((i, mid, amt))
    return out


LINE = re.compile(r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([A-Z]+)[^\n\r\x85\u2028\u2029]*\Z")


def parse_log(b):
    """(time, level) of a valid line, else None."""
    s = text(b)
    if s is None:
        return None
    m = LINE.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(g) for g in m.groups()[:6])
    if not (1 <= y and 1 <= mo <= 12 and 1 <= d <= 31 and mi <= 59 and se <= 59):
        return None
    if not (h <= 23 or (h == 24 and mi == 0 and se == 0)):
        return None
    d = min(d, calendar.monthrange(y, mo)[1])
    t = dt.datetime(y, mo, d) + dt.timedelta(hours=h, minutes=mi, seconds=se)
    return t, m.group(7)


def minute(t: dt.datetime) -> dt.datetime:
    return t.replace(second=0, microsecond=0)


def utc(t: dt.datetime) -> dt.datetime:
    """A timestamp as a naive UTC datetime."""
    return t if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


LOG_TOPIC = "service-logs"
TAIL_START = dt.datetime(2025, 3, 6)


def stored_positions(data_dir: str, topic: str | None = None) -> dict:
    """{(topic, partition): offset} of the latest committed_at (greatest offset on a tie)."""
    best = {}
    for r in rows(data_dir, "offset_commits"):
        if topic is not None and r["topic"] != topic:
            continue
        k = (r["topic"], r["partition"])
        cand = (utc(r["committed_at"]), r["offset"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: v[1] for k, v in best.items()}


def unique_by_id(rs: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rs:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def tail_rows(data_dir: str, start: dt.datetime = TAIL_START) -> list[dict]:
    """Payment rows at or above each partition's first offset timestamped at or after start."""
    src = rows(data_dir, "payment_messages")
    starts = {}
    for r in src:
        if utc(r["timestamp"]) >= start:
            k = (r["topic"], r["partition"])
            starts[k] = min(starts.get(k, r["offset"]), r["offset"])
    return [r for r in src if (r["topic"], r["partition"]) in starts and r["offset"] >= starts[(r["topic"], r["partition"])]]
