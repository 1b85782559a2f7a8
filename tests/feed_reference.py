"""Plain-Python readings of the feed rules, used as brute-force expectations.

These follow the written rules record by record with the standard ``json``
module; they share no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json

SLOTS = [(0, "s"), (1, "s"), (2, "s"), (5, "d"), (6, "d"), (7, "d"), (8, "b"), (9, "d"),
         (10, "d"), (11, "d"), (13, "d"), (14, "s"), (15, "b"), (16, "l")]


class _Raw(str):
    """A JSON number kept as the text it was written with."""


def loads_raw(text: str):
    return json.loads(text, parse_float=_Raw, parse_int=_Raw, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def document(text):
    if text is None:
        return None, "null_value"
    try:
        return loads_raw(text), None
    except ValueError:
        return None, "malformed_json"


def states_of(text):
    """(list of vectors, reason) per the feed rules; reason is None when rows come out."""
    doc, why = document(text)
    if why:
        return None, why
    if not isinstance(doc, dict) or doc.get("states") is None:
        return None, "no_states"
    st = doc["states"]
    if isinstance(st, str):
        try:
            st = loads_raw(st)
        except ValueError:
            return None, "invalid_states"
    if not isinstance(st, list) or any(not (x is None or isinstance(x, list)) for x in st):
        return None, "invalid_states"
    if not st:
        return None, "empty_states"
    return st, None


def slot_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Raw):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def cast(text, kind):
    if text is None:
        return None
    if kind == "s":
        return text
    if kind == "b":
        t = text.strip().lower()
        return {"true": True, "false": False, "t": True, "f": False, "yes": True, "no": False,
                "y": True, "n": False, "1": True, "0": False}.get(t)
    try:
        x = float(text)
    except ValueError:
        return None
    if kind == "d":
        return x
    if x != x or x in (float("inf"), float("-inf")) or x != int(x):
        return None
    return int(x)


def position_rows(text):
    states, _ = states_of(text)
    out = []
    for vec in states or []:
        vec = vec or []
        texts = [slot_text(vec[i]) if vec is not None and i < len(vec) else None for i, _ in SLOTS]
        out.append(tuple(cast(t, k) for t, (_, k) in zip(texts, SLOTS)))
    return out


def state_rows(text):
    states, _ = states_of(text)
    return [None if v is None else tuple(slot_text(x) for x in v) for v in (states or [])]


def whole_time(doc):
    if not isinstance(doc, dict):
        return None
    t = doc.get("time")
    if isinstance(t, _Raw):
        x = float(t)
        if x == int(x):
            return int(x)
    return None


def epoch(ts):
    return dt.datetime.fromtimestamp(ts, tz=dt.timezone.utc)


def as_string(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    return slot_text(v) if not isinstance(v, (list, dict)) else json.dumps(v, separators=(",", ":"))


def as_long(v):
    if isinstance(v, _Raw) and all(ch not in v for ch in ".eE"):
        return int(v)
    return None


def as_double(v):
    return float(v) if isinstance(v, _Raw) else None


def as_bool(v):
    return v if isinstance(v, bool) else None


def as_long_list(v):
    if not isinstance(v, list):
        return None
    out = []
    for x in v:
        if x is None:
            out.append(None)
        elif as_long(x) is None:
            return None
        else:
            out.append(as_long(x))
    return out


def as_json_list(v):
    return None if v is None else json.dumps(v, separators=(",", ":"))


def as_instant(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t


def sub(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def struct_or_none(d, key):
    v = d.get(key) if isinstance(d, dict) else None
    return v if isinstance(v, dict) else None


def airport_row(doc):
    d = doc if isinstance(doc, dict) else {}
    geometry = struct_or_none(d, "geometry")
    coords = sub(geometry, "coordinates")
    if isinstance(coords, list) and all(x is None or isinstance(x, _Raw) for x in coords):
        coords = [None if x is None else float(x) for x in coords]
    else:
        coords = None
    elev = struct_or_none(d, "elevation")
    geoid = struct_or_none(d, "elevationGeoid")
    return (
        as_string(d.get("_id")), as_string(d.get("name")), as_long(d.get("type")),
        as_json_list(as_long_list(d.get("trafficType"))), as_double(d.get("magneticDeclination")),
        as_string(d.get("country")),
        coords[0] if coords and len(coords) > 0 else None,
        coords[1] if coords and len(coords) > 1 else None,
        as_double(sub(elev, "value")), as_long(sub(elev, "unit")), as_long(sub(elev, "referenceDatum")),
        as_double(sub(geoid, "geoidHeight")), as_double(sub(geoid, "hae")),
        as_bool(d.get("ppr")), as_bool(d.get("private")), as_bool(d.get("skydiveActivity")),
        as_bool(d.get("winchOnly")), as_instant(d.get("createdAt")), as_instant(d.get("updatedAt")),
        as_string(d.get("createdBy")), as_string(d.get("updatedBy")), as_long(d.get("__v")),
        as_string(sub(geometry, "type")),
    )


def runway_rows(doc):
    d = doc if isinstance(doc, dict) else {}
    rws = d.get("runways")
    if not isinstance(rws, list) or any(not (r is None or isinstance(r, dict)) for r in rws):
        return []
    parent = as_string(d.get("_id"))
    out = []
    for r in rws:
        r = r or {}
        surface = struct_or_none(r, "surface")
        dim = struct_or_none(r, "dimension")
        dd = struct_or_none(r, "declaredDistance")

        def vu(s, k):
            x = struct_or_none(s, k) if s else None
            return as_double(sub(x, "value")), as_long(sub(x, "unit"))

        out.append((
            parent, as_string(r.get("_id")), as_string(r.get("designator")), as_double(r.get("trueHeading")),
            as_bool(r.get("alignedTrueNorth")), as_long(r.get("operations")), as_bool(r.get("mainRunway")),
            as_long(r.get("turnDirection")), as_bool(r.get("takeOffOnly")), as_bool(r.get("landingOnly")),
            as_json_list(as_long_list(sub(surface, "composition"))), as_long(sub(surface, "mainComposite")),
            as_long(sub(surface, "condition")), *vu(dim, "length"), *vu(dim, "width"),
            *vu(dd, "tora"), *vu(dd, "lda"), as_bool(r.get("pilotCtrlLighting")),
        ))
    return out


def page_items(text):
    """(items, ok) for an airport page: items as parsed JSON values, ok False when unreadable."""
    doc, why = document(text)
    if why or not isinstance(doc, dict):
        return None, False
    items = doc.get("items")
    if isinstance(items, str):
        try:
            items = loads_raw(items)
        except ValueError:
            return None, False
    if not isinstance(items, list):
        return None, False
    return items, True
