"""Plain-Python versions of the staging and fact rules, used as test oracles.

They loop over rows one at a time, which is only sensible for small inputs;
the point is that they follow the written rules directly and share no code
with the Spark operators.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

_WS = " \t\n\r"
_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$", re.ASCII)
_PLAIN = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$", re.ASCII)
_MISSING = object()


def _reject_constant(name):
    raise ValueError(name)


def strict_document(text):
    """The parsed JSON value, or _MISSING when the text is not exactly one JSON value."""
    if text is None:
        return _MISSING
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return _MISSING


def _text(doc, key):
    if key not in doc:
        return None
    v = doc[key]
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _price(doc):
    v = doc.get("price")
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _PLAIN.match(v):
        return float(v)
    return None


def _timestamp(doc):
    v = doc.get("timestamp")
    if not isinstance(v, str):
        return None
    m = _TS.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(8) or "").ljust(6, "0")
    try:
        return dt.datetime(y, mo, d, h, mi, s, int(frac or 0))
    except ValueError:
        return None


def stage(messages):
    """Staged rows (as tuples in staged column order) from (payload, loaded_at) pairs."""
    out = []
    for payload, loaded_at in messages:
        doc = strict_document(payload)
        if not isinstance(doc, dict) or "event_type" not in doc:
            continue
        out.append((
            _text(doc, "event_id"), _text(doc, "user_id"), _text(doc, "session_id"),
            _text(doc, "event_type"), _text(doc, "product_id"), _text(doc, "product_name"),
            _price(doc), _timestamp(doc), loaded_at,
        ))
    return out


def _floor_seconds(t):
    return int((t.replace(microsecond=0) - dt.datetime(1970, 1, 1)).total_seconds())


def session_facts(staged):
    """Session fact rows keyed by (session_id, user_id), from staged tuples."""
    groups = defaultdict(list)
    for row in staged:
        groups[(row[2], row[1])].append(row)
    facts = {}
    for (sid, uid), rows in groups.items():
        views = [r[5] for r in rows if r[3] == "view" and r[5] is not None]
        buys = [r[5] for r in rows if r[3] == "purchase" and r[5] is not None]
        times = [r[7] for r in rows if r[7] is not None]
        start, end = (min(times), max(times)) if times else (None, None)
        facts[(sid, uid)] = dict(
            session_id=sid, user_id=uid,
            viewed_product=max(views) if views else None,
            purchased_product=max(buys) if buys else None,
            viewed=int(any(r[3] == "view" for r in rows)),
            added_to_cart=int(any(r[3] == "add_to_cart" for r in rows)),
            purchased=int(any(r[3] == "purchase" for r in rows)),
            session_revenue=sum(r[6] for r in rows if r[3] == "purchase" and r[6] is not None),
            session_start=start, session_end=end,
            session_duration_seconds=None if start is None else _floor_seconds(end) - _floor_seconds(start),
            total_events=len(rows),
        )
    return facts


def round_half_up(num, den, scale, places):
    if den == 0:
        return None
    unit = 10 ** places
    k = scale * unit
    return ((2 * k * num + den) // (2 * den)) / unit


def user_facts(facts, staged):
    """User fact rows keyed by user_id."""
    per_user = defaultdict(list)
    for f in facts.values():
        per_user[f["user_id"]].append(f)
    views = defaultdict(lambda: defaultdict(int))
    for r in staged:
        if r[3] == "view" and r[1] is not None:
            views[r[1]][r[5]] += 1
    out = {}
    for uid, rows in per_user.items():
        n = sum(1 for r in rows if r["session_id"] is not None)
        p = sum(r["purchased"] for r in rows)
        fav = fav_count = None
        if uid is not None and views.get(uid):
            fav, fav_count = sorted(views[uid].items(),
                                    key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0]
        starts = [r["session_start"] for r in rows if r["session_start"] is not None]
        out[uid] = dict(
            user_id=uid, total_sessions=n,
            total_view_sessions=sum(r["viewed"] for r in rows),
            total_cart_sessions=sum(r["added_to_cart"] for r in rows),
            total_purchase_sessions=p,
            lifetime_revenue=sum(r["session_revenue"] for r in rows),
            purchase_rate=round_half_up(p, n, 1, 2),
            most_viewed_product=fav, most_viewed_product_count=fav_count,
            first_seen=min(starts) if starts else None, last_seen=max(starts) if starts else None,
        )
    return out


def raw_checks(payloads):
    """(missing critical fields, repeated event id values) over raw payload texts."""
    missing = 0
    ids = defaultdict(int)
    for text in payloads:
        doc = strict_document(text)
        obj = doc if isinstance(doc, dict) else None
        if obj is None or "event_type" not in obj or "session_id" not in obj:
            missing += 1
        key = None if obj is None or "event_id" not in obj else json.dumps(obj["event_id"], sort_keys=True)
        ids[key] += 1
    return missing, sum(1 for n in ids.values() if n > 1)


def key_profile(payloads):
    """{key: (messages holding it, messages holding JSON null)} over object documents."""
    out = defaultdict(lambda: [0, 0])
    for text in payloads:
        doc = strict_document(text)
        if isinstance(doc, dict):
            for k, v in doc.items():
                out[k][0] += 1
                out[k][1] += v is None
    return {k: tuple(v) for k, v in out.items()}


def quarantine_reasons(payloads):
    reasons = []
    for text in payloads:
        doc = strict_document(text)
        if doc is _MISSING:
            reasons.append("not_json")
        elif not isinstance(doc, dict):
            reasons.append("not_object")
        elif "event_type" not in doc:
            reasons.append("no_event_type")
        else:
            reasons.append(None)
    return reasons


def parse_reply(reply):
    """(intent, reasoning) by the reply rules, Python str.strip() for outer white space."""
    text = reply.strip()
    doc = strict_document(text)
    if isinstance(doc, dict) and "intent" in doc and "reasoning" in doc:
        return _text(doc, "intent"), _text(doc, "reasoning")
    return "unclassified", "Could not parse model response: " + text[:100]
