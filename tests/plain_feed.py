"""A plain-Python reading of feed documents, the brute-force version the tests compare with."""

from __future__ import annotations

import datetime as dt
import json
import re

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def valid_date(text) -> bool:
    if not isinstance(text, str) or not DATE.fullmatch(text):
        return False
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def parse(status, body):
    """The parsed document when accepted, else None (Python keeps the last repeated key)."""
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    for areas in doc.values():
        if not isinstance(areas, dict):
            return None
        if any(not isinstance(a, dict) for a in areas.values()):
            return None
    return doc


def whole(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return None


def counts(rows):
    """(doc_id, measure, accepted, n_countries, n_entries) per landed row."""
    out = []
    for r in rows:
        doc = parse(r["http_status"], r["body"])
        if doc is None:
            out.append((r["doc_id"], r["measure"], False, None, None))
            continue
        n = sum(len(a["dates"]) for areas in doc.values() for a in areas.values()
                if isinstance(a.get("dates"), dict))
        out.append((r["doc_id"], r["measure"], True, len(doc), n))
    return out


def entries(rows):
    """(doc_id, measure, country, region, obs_date, total) for every valid date entry."""
    out = []
    for r in rows:
        doc = parse(r["http_status"], r["body"])
        if doc is None:
            continue
        for country, areas in doc.items():
            for region, area in areas.items():
                dates = area.get("dates")
                if not isinstance(dates, dict):
                    continue
                for day, v in dates.items():
                    if valid_date(day):
                        out.append((r["doc_id"], r["measure"], country, region, day, whole(v)))
    return out
