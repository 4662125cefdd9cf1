"""A plain-Python model of loan-message decoding, validation and flattening.

Used by the tests as a brute-force check of the Spark jobs: each record is
decoded and parsed on its own with Python's json module, then the fields are
read by the documented rules.
"""

from __future__ import annotations

import json

FIELDS = ("application_id", "customer", "loan", "scoring", "documents", "decision_status", "submitted_at")
INT_MIN, INT_MAX = -2 ** 31, 2 ** 31 - 1


class Num(str):
    """A JSON number kept as the text it was written with."""


class Whole(Num):
    """A JSON number written without fraction or exponent."""


def _reject_constant(name):
    raise ValueError(name)


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def parse_object(text: str | None):
    """The parsed object, or None unless text is exactly one JSON object (white space around allowed)."""
    if text is None:
        return None
    try:
        v = json.loads(text, parse_int=Whole, parse_float=Num, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def is_valid(value: bytes | None) -> bool:
    return parse_object(decode(value)) is not None


def text_field(v):
    """A text field as Spark's JSON reader gives it: strings as they are, whole numbers and
    booleans as their text; objects and arrays are not used in text fields by these tests."""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return None


def int_field(v):
    if isinstance(v, Whole):
        n = int(v)
        return n if INT_MIN <= n <= INT_MAX else None
    return None


def _sub(obj, name):
    v = obj.get(name) if isinstance(obj, dict) else None
    return v if isinstance(v, dict) else None


def flat_rows(value: bytes | None) -> list[tuple]:
    """The flat rows of one record: one per document, or one with null document columns."""
    m = parse_object(decode(value))
    if m is None:
        return [(None,) * 11]
    cust, loan, scoring = _sub(m, "customer"), _sub(m, "loan"), _sub(m, "scoring")
    head = (text_field(m.get("application_id")),
            text_field((cust or {}).get("customer_id")), text_field((cust or {}).get("region")),
            int_field((loan or {}).get("amount")), int_field((loan or {}).get("term_months")),
            int_field((scoring or {}).get("score")), text_field((scoring or {}).get("risk_level")))
    tail = (text_field(m.get("decision_status")), text_field(m.get("submitted_at")))
    docs = m.get("documents")
    if not isinstance(docs, list) or not docs:
        return [head + (None, None) + tail]
    rows = []
    for d in docs:
        d = d if isinstance(d, dict) else {}
        rows.append(head + (text_field(d.get("type")), text_field(d.get("status"))) + tail)
    return rows


def message(value: bytes | None) -> dict | None:
    """The fields of one record read as the flatten reads them; None when malformed.

    ``documents`` is the list of (type, status) pairs, None for a null
    element, or None when documents is not an array.
    """
    m = parse_object(decode(value))
    if m is None:
        return None
    cust, loan, scoring = _sub(m, "customer") or {}, _sub(m, "loan") or {}, _sub(m, "scoring") or {}
    docs = m.get("documents")
    if isinstance(docs, list):
        docs = [None if d is None else (text_field(d.get("type")), text_field(d.get("status")))
                if isinstance(d, dict) else (None, None) for d in docs]
    else:
        docs = None
    return {
        "application_id": text_field(m.get("application_id")),
        "customer_id": text_field(cust.get("customer_id")),
        "region": text_field(cust.get("region")),
        "amount": int_field(loan.get("amount")),
        "term_months": int_field(loan.get("term_months")),
        "score": int_field(scoring.get("score")),
        "risk_level": text_field(scoring.get("risk_level")),
        "documents": docs,
        "decision_status": text_field(m.get("decision_status")),
        "submitted_at": text_field(m.get("submitted_at")),
    }


def _text_ok(v) -> bool:
    return v is None or isinstance(v, (str, Num))


def _int_ok(v) -> bool:
    return v is None or (isinstance(v, Whole) and INT_MIN <= int(v) <= INT_MAX)


def _obj_ok(v, texts=(), ints=()) -> bool:
    if v is None:
        return True
    if not isinstance(v, dict):
        return False
    return all(_text_ok(v.get(t)) for t in texts) and all(_int_ok(v.get(i)) for i in ints)


def parse_error(value: bytes | None) -> str | None:
    """The first problem of a record, or None when it fits the message schema."""
    if value is None:
        return "null_value"
    m = parse_object(decode(value))
    if m is None:
        return "not_object"
    if any(f not in m for f in FIELDS):
        return "missing_field"
    docs = m.get("documents")
    ok = (_text_ok(m.get("application_id")) and _text_ok(m.get("decision_status"))
          and _text_ok(m.get("submitted_at"))
          and _obj_ok(m.get("customer"), texts=("customer_id", "region"))
          and _obj_ok(m.get("loan"), ints=("amount", "term_months"))
          and _obj_ok(m.get("scoring"), texts=("risk_level",), ints=("score",))
          and (docs is None or (isinstance(docs, list)
                                and all(_obj_ok(d, texts=("type", "status")) for d in docs))))
    return None if ok else "type_mismatch"


def submitted_epoch(text: str | None) -> int | None:
    """Seconds since the epoch of an exact yyyy-MM-ddTHH:mm:ssZ text, else None."""
    import datetime as dt
    import re
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp())


def percentile(values: list[float], p: float) -> float | None:
    """Linear interpolation between closest ranks of the sorted values."""
    import math
    if not values:
        return None
    v = sorted(values)
    pos = p * (len(v) - 1)
    k = math.floor(pos)
    if k + 1 >= len(v):
        return float(v[k])
    return v[k] + (pos - k) * (v[k + 1] - v[k])
