"""Plain-Python versions of the advisor's per-message and per-session logic, used as
independent expectations for the Spark jobs on small tables."""

from __future__ import annotations

import json
import math

from homesift.plans import reference_sql as Q
from tests.support import duck

FOUND = "Based on your preferences, here are some recommended properties:"
INVITE = "Type an address to learn more:"
SORRY = "Sorry, no properties match your preferences at the moment. Please try adjusting your criteria."
KEYS = ("budget", "state", "city", "beds", "baths", "sqft")


def _is_num_text(v):
    import re
    return isinstance(v, str) and re.fullmatch(r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?", v)


def _to_int(v, bits):
    if v is None:
        return None
    if isinstance(v, bool):
        raise ValueError
    if isinstance(v, str):
        if not _is_num_text(v):
            raise ValueError
        v = float(v) if any(c in v for c in ".eE") else int(v)
    if isinstance(v, float):
        if not math.isfinite(v) or v != int(v):
            raise ValueError
        v = int(v)
    if not isinstance(v, int) or not -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        raise ValueError
    return v


def _to_float(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise ValueError
    if isinstance(v, str):
        if not _is_num_text(v):
            raise ValueError
        v = float(v)
    if not isinstance(v, (int, float)) or not math.isfinite(float(v)):
        raise ValueError
    return float(v)


def parse(reply, strict=False):
    """(status, criteria dict, present keys) of one reply text."""
    if reply is None:
        return "no_reply", {}, []
    s = reply.strip()
    if strict:
        text = s if s.startswith("{") and s.endswith("}") else None
    else:
        try:
            a, b = s.index("{"), s.rindex("}")
            text = s[a:b + 1]
        except ValueError:
            text = None
    if text is None:
        return "no_object", {}, []

    def bad_constant(x):
        raise ValueError(x)
    try:
        obj = json.loads(text, parse_constant=bad_constant)
    except ValueError:
        return "invalid_json", {}, []
    if not isinstance(obj, dict):
        return "invalid_json", {}, []
    try:
        crit = {
            "budget": _to_int(obj.get("budget"), 64), "beds": _to_int(obj.get("beds"), 32),
            "sqft": _to_int(obj.get("sqft"), 32), "baths": _to_float(obj.get("baths")),
        }
        for k in ("state", "city"):
            v = obj.get(k)
            if v is not None and not isinstance(v, str):
                raise ValueError
            crit[k] = v
    except ValueError:
        return "invalid_value", {}, []
    return "ok", crit, sorted(k for k in KEYS if k in obj)


def assembled_replies(con):
    return dict(con.execute(
        f"WITH {Q._REPLIES} SELECT request_id, reply_text FROM assembled"
    ).fetchall())


def curated_rows(con):
    cols = ["pid", "address", "city", "state", "price", "beds", "baths", "sqft", "description"]
    rows = con.execute(f"SELECT {', '.join(cols)} FROM ({Q.CURATED_LISTINGS})").fetchall()
    return [dict(zip(cols, r)) for r in rows]


def matches(row, crit, present=None):
    if row["price"] is None or row["price"] < 30000:
        return False
    for k in KEYS:
        v = crit.get(k)
        applied = v is not None or (present is not None and k in present)
        if k == "city" and v == "null":
            applied = False
        if not applied:
            continue
        if v is None:
            return False
        have = row["price"] if k == "budget" else row[k]
        if have is None:
            return False
        if k == "budget" and not have <= v:
            return False
        if k == "sqft" and not have >= v:
            return False
        if k in ("state", "city", "beds", "baths") and have != v:
            return False
    return True


def shortlist(rows, crit, present=None, k=20):
    hits = sorted((r for r in rows if matches(r, crit, present)), key=lambda r: (r["price"], r["pid"]))
    seen, out = set(), []
    for r in hits:
        if r["address"] in seen:
            continue
        seen.add(r["address"])
        out.append(r)
    return out[:k]


def fmt(v):
    return "None" if v is None else str(v)


def line(r):
    return (f"Address: {fmt(r['address'])}, City: {fmt(r['city'])}, State: {fmt(r['state'])}, "
            f"Price: {fmt(r['price'])}, Beds: {fmt(r['beds'])}, Baths: {fmt(r['baths'])}, Sqft: {fmt(r['sqft'])}")


def details(r):
    return (f"Here are the details for the home at {fmt(r['address'])}:\nCity: {fmt(r['city'])}\n"
            f"State: {fmt(r['state'])}\nPrice: {fmt(r['price'])}\nBeds: {fmt(r['beds'])}\n"
            f"Baths: {fmt(r['baths'])}\nSqft: {fmt(r['sqft'])}\nDescription: {fmt(r['description'])}")


def respond(lst, invite=True):
    if not lst:
        return SORRY
    text = FOUND + "\n" + "\n".join(line(r) for r in lst)
    return text + "\n\n" + INVITE if invite else text


def message_answers(source_dir, strict=False):
    con = duck(source_dir)
    replies = assembled_replies(con)
    rows = curated_rows(con)
    free = [r[0] for r in con.execute("SELECT request_id FROM chat_messages WHERE session_id IS NULL").fetchall()]
    out = {}
    for rid in free:
        status, crit, present = parse(replies.get(rid), strict)
        if status == "invalid_value":
            lst = []
        else:
            lst = shortlist(rows, crit, present if strict else None)
        out[rid] = (status, len(lst), respond(lst, invite=not strict))
    return out


def routed_sessions(source_dir):
    """(session_id, turn_no) -> (action, request_id, address, shortlist_size, response)."""
    con = duck(source_dir)
    replies = assembled_replies(con)
    rows = curated_rows(con)
    turns = con.execute(
        "SELECT DISTINCT session_id, turn_no, utterance, request_id FROM session_turns ORDER BY 1, 2"
    ).fetchall()
    cache, out, state, current = {}, {}, [], None
    for sid, tno, utt, rid in turns:
        if sid != current:
            current, state = sid, []
        hit = next((r for r in state if r["address"] is not None
                    and r["address"].lower().startswith(utt.lower())), None)
        if hit is not None:
            out[(sid, tno)] = ("detail", None, hit["address"], len(state), details(hit))
            continue
        if rid not in cache:
            status, crit, _ = parse(replies.get(rid) if rid is not None else None)
            cache[rid] = [] if status == "invalid_value" else shortlist(rows, crit)
        state = cache[rid]
        out[(sid, tno)] = ("search", rid, None, len(state), respond(state))
    return out
