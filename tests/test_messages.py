"""Topic jobs checked against a plain-Python model, record by record.

The whole loan_topic table of each folder is run through both the Spark job
and ``tests.message_model``; results are compared as multisets.  A small
set of hand-built records covers the rare shapes of payloads.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from lendlake.operators import messages as m
from lendlake.operators import topic_reports as tr
from lendlake.schemas import TOPIC_SCHEMA
from lendlake.sources.tables import read_topic
from tests import message_model as mm
from tests.helpers import diff, same_rows

FOLDERS = ["sf0.01", "odd"]

# Made-up payloads for the test: every shape the jobs must handle.
EDGE_VALUES = [
    None,
    b"",
    b"   ",
    b"null",
    b"7",
    b"[]",
    b"[{}]",
    b"{}",
    b' \n{"application_id": "a1"}\t ',
    b'{"application_id": "a1"} trailing',
    b'{"application_id": "a1"}]',
    b'{"application_id": "a1"}{"x": 1}',
    b'{"application_id": "a1", "loan": {"amount": 1',
    b"not json at all",
    b'{"application_id": "a\xff\xfeb", "customer": {"customer_id": "c1", "region": "DE-NW"}}',
    b'{"application_id": 12345, "customer": {"customer_id": 98765, "region": "DE-NW"}}',
    b'{"application_id": true, "customer": null, "loan": null, "scoring": null, "documents": null,'
    b' "decision_status": "approved", "submitted_at": null}',
    b'{"loan": {"amount": "25000", "term_months": 12.5}, "scoring": {"score": 4294967296}}',
    b'{"loan": {"amount": -7000, "term_months": 2147483647}, "scoring": {"score": -2147483648}}',
    b'{"loan": [1, 2], "scoring": "high", "customer": null}',
    b'{"documents": null}',
    b'{"documents": []}',
    b'{"documents": [null]}',
    b'{"documents": ["x", {"type": "passport", "status": "verified"}, 7, [1]]}',
    b'{"documents": {"type": "passport", "status": "verified"}}',
    b'{"documents": [{"type": "passport", "status": "verified"}, {"type": "passport", "status": "verified"}]}',
    b'{"documents": [{"type": "passport"}, null, {"status": "pending", "extra": "x"}]}',
    b'{"documents": [{"type": "passport", "type": "id", "status": "verified"}, {"type": "p2", "status": "s"}]}',
    b'{"documents": [{"type": "a", "type": "b"}, 5, null]}, {"x": 1}',
    b'{"documents": [{"type": "a", "type": "b"}, 5, null]}',
    b'{"_end": "1"}',
    b'{"Application_ID": "a2", "DOCUMENTS": [{"type": "passport"}]}',
    b'{"application_id": "a3", "decision_status": "approved", "submitted_at": "2026-05-03T10:00:00Z",'
    b' "customer": {"customer_id": "c", "region": "DE-BY"}, "loan": {"amount": 10000, "term_months": 24},'
    b' "scoring": {"score": 700, "risk_level": "low"},'
    b' "documents": [{"type": "passport", "status": "pending"}, {"type": "income_statement", "status": "verified"}],'
    b' "note": "' + b"x" * 3000 + b'"}',
    b'{"application_id": "a4", "decision_status": "approved", "submitted_at": "2026-02-30T10:00:00Z",'
    b' "customer": {"customer_id": "c", "region": "DE-BY"}, "loan": {"amount": 10000, "term_months": 24},'
    b' "scoring": {"score": 700, "risk_level": "low"}, "documents": [{"type": "passport", "status": "verified"}]}',
    b'{"application_id": "a5", "decision_status": "approved", "submitted_at": "2026-05-03 10:00:00",'
    b' "customer": {"customer_id": "c", "region": "de-by"}, "loan": {"amount": 10000, "term_months": 24},'
    b' "scoring": {"score": null, "risk_level": null}, "documents": [{"type": null, "status": null}]}',
]


@pytest.fixture(scope="module")
def edge_records(spark):
    base = dt.datetime(2026, 5, 3, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(None, v, "loan_applications", i % 3, i, base + dt.timedelta(minutes=i), 0)
            for i, v in enumerate(EDGE_VALUES + EDGE_VALUES[-3:])]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _inputs(spark, data_root, edge_records):
    yield "edge", edge_records
    for folder in FOLDERS:
        yield folder, read_topic(spark, f"{data_root}/{folder}")


@pytest.fixture(scope="module")
def cases(spark, data_root, edge_records):
    out = []
    for name, records in _inputs(spark, data_root, edge_records):
        rows = [r.asDict() for r in records.collect()]
        for r in rows:
            r["timestamp"] = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            r["msg"] = mm.message(r["value"])
        out.append((name, records, rows))
    return out


def _check(actual_df, expected, digits=9):
    actual = [tuple(r) for r in actual_df.collect()]
    assert same_rows(actual, expected, digits), diff(actual, expected, digits)


def test_flatten(cases):
    for _, records, rows in cases:
        expected = [fr for r in rows for fr in mm.flat_rows(r["value"])]
        _check(m.flatten_loan_messages(records), expected)


def test_flatten_text_lines_equals_topic_flatten(spark, cases):
    for _, records, rows in cases:
        lines = spark.createDataFrame([(mm.decode(r["value"]),) for r in rows if r["value"] is not None],
                                      "value string")
        expected = [fr for r in rows if r["value"] is not None for fr in mm.flat_rows(r["value"])]
        _check(m.flatten_text_lines(lines), expected)


def test_decode_and_validate(cases):
    for _, records, rows in cases:
        _check(m.kafka_payload_decode(records),
               [(r["partition"], r["offset"], r["timestamp"], mm.decode(r["value"])) for r in rows])
        _check(m.loan_message_validate(records),
               [(r["partition"], r["offset"], mm.is_valid(r["value"])) for r in rows])


def test_parse_errors(cases):
    for _, records, rows in cases:
        expected = [(r["partition"], r["offset"], r["timestamp"], mm.parse_error(r["value"]), mm.decode(r["value"]))
                    for r in rows if mm.parse_error(r["value"]) is not None]
        _check(m.messages_parse_errors(records), expected)


def test_edge_parse_error_reasons(cases):
    _, records, rows = cases[0]
    reasons = Counter(r["reason"] for r in m.messages_parse_errors(records).collect())
    assert set(reasons) == {"null_value", "not_object", "missing_field", "type_mismatch"}
    full = [r for r in rows if r["msg"] and r["msg"]["application_id"] in ("a3", "a4", "a5")]
    assert all(mm.parse_error(r["value"]) is None for r in full)


def test_documents_per_message(cases):
    for _, records, rows in cases:
        counts = Counter(len(r["msg"]["documents"]) if r["msg"] and r["msg"]["documents"] is not None else 0
                         for r in rows)
        _check(m.documents_per_message(records), list(counts.items()))


def test_approved_with_open_documents(cases):
    for _, records, rows in cases:
        expected = []
        for r in rows:
            msg = r["msg"]
            if not msg or msg["decision_status"] != "approved" or not msg["documents"]:
                continue
            open_docs = sum(1 for d in msg["documents"] if d is None or d[1] != "verified")
            if open_docs:
                expected.append((r["partition"], r["offset"], msg["application_id"],
                                 len(msg["documents"]), open_docs))
        _check(m.approved_with_open_documents(records), expected)


def test_missing_verified_passport(cases):
    for _, records, rows in cases:
        expected = []
        for r in rows:
            msg = r["msg"]
            if not msg or all(v is None for v in msg.values()):
                continue
            docs = [d for d in (msg["documents"] or []) if d is not None]
            if not any(d == ("passport", "verified") for d in docs):
                expected.append((r["partition"], r["offset"], msg["application_id"], msg["decision_status"],
                                 any(d[0] == "passport" for d in docs)))
        _check(m.missing_verified_passport(records), expected)


def test_redeliveries_and_repeated_ids(cases):
    for _, records, rows in cases:
        by_value = defaultdict(list)
        for r in rows:
            if r["value"] is not None:
                by_value[bytes(r["value"])].append(r["timestamp"])
        expected = [(mm.decode(v), len(ts), min(ts), max(ts)) for v, ts in by_value.items() if len(ts) >= 2]
        _check(m.message_redeliveries(records), expected)

        per_id = defaultdict(list)
        for r in rows:
            if r["msg"] and r["msg"]["application_id"] is not None:
                per_id[r["msg"]["application_id"]].append(bytes(r["value"]))
        expected = [(a, len(vs), len(set(vs))) for a, vs in per_id.items() if len(set(vs)) >= 2]
        _check(m.repeated_application_ids(records), expected)


def test_flatten_dedup(cases):
    for _, records, rows in cases:
        first = {}
        kept = []
        for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
            if r["value"] is None:
                kept.append(r)
            elif bytes(r["value"]) not in first:
                first[bytes(r["value"])] = r
                kept.append(r)
        expected = [(r["partition"], r["offset"]) + fr for r in kept for fr in mm.flat_rows(r["value"])]
        _check(m.flatten_loan_messages_dedup(records), expected)


def test_amount_bins_and_trend(cases):
    import numpy as np
    for _, records, rows in cases:
        loans = [r["msg"] for r in rows if r["msg"] and r["msg"]["amount"] is not None]
        bins = defaultdict(list)
        for msg in loans:
            bins[(msg["amount"] // 5000) * 5000].append(msg["score"])
        _check(tr.loan_amount_histogram(records), [(b, b + 5000, len(s)) for b, s in bins.items()])
        expected = []
        for b, scores in bins.items():
            present = [s for s in scores if s is not None]
            expected.append((b, len(scores), sum(present) / len(present) if present else None,
                             min(present) if present else None, max(present) if present else None))
        _check(tr.credit_score_by_amount(records), expected)

        pairs = np.array([(msg["amount"], msg["score"]) for msg in loans if msg["score"] is not None], float)
        if len(pairs) >= 2:
            x, y = pairs[:, 0], pairs[:, 1]
            sx, sy = x.std(), y.std()
            corr = float(((x - x.mean()) * (y - y.mean())).mean() / (sx * sy)) if sx > 0 and sy > 0 else None
            slope = float(((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()) if sx > 0 else None
            intercept = float(y.mean() - slope * x.mean()) if slope is not None else None
        else:
            corr = slope = intercept = None
        _check(tr.credit_score_amount_trend(records), [(len(pairs), corr, slope, intercept)], digits=6)


def test_document_verification_status(cases):
    for _, records, rows in cases:
        docs = Counter(fr[7:9] for r in rows for fr in mm.flat_rows(r["value"])
                       if fr[7] is not None or fr[8] is not None)
        per_type = Counter()
        for (t, _), n in docs.items():
            per_type[t] += n
        _check(tr.document_verification_status(records),
               [(t, s, n, n / per_type[t]) for (t, s), n in docs.items()])


def test_messages_by_day_region(cases):
    for _, records, rows in cases:
        groups = defaultdict(lambda: [0, None, 0])
        for r in rows:
            msg = r["msg"] or {}
            ts = mm.submitted_epoch(msg.get("submitted_at"))
            day = dt.datetime.fromtimestamp(ts, dt.timezone.utc).date() if ts is not None else None
            g = groups[(day, msg.get("region"))]
            g[0] += 1
            if msg.get("amount") is not None:
                g[1] = (g[1] or 0) + msg["amount"]
            g[2] += msg.get("decision_status") == "approved"
        _check(tr.messages_by_day_region(records), [k + tuple(v) for k, v in groups.items()])


def _delays(rows):
    for r in rows:
        msg = r["msg"] or {}
        ts = mm.submitted_epoch(msg.get("submitted_at"))
        if ts is not None:
            arrived = int(r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp())
            yield r, msg, arrived - ts


def test_arrival_delay_and_late_messages(cases):
    for _, records, rows in cases:
        per_region = defaultdict(list)
        late = []
        for r, msg, delay in _delays(rows):
            per_region[msg.get("region")].append(delay)
            if delay > 3600:
                late.append((r["partition"], r["offset"], msg.get("application_id"), msg.get("submitted_at"),
                             r["timestamp"], delay))
        expected = [(reg, len(v), mm.percentile(v, 0.5), mm.percentile(v, 0.9), mm.percentile(v, 0.99), max(v))
                    for reg, v in per_region.items()]
        _check(tr.message_arrival_delay(records), expected, digits=6)
        _check(tr.late_messages(records), late)


def test_last_value_of_a_repeated_field_is_judged(spark):
    # Made-up payloads that write the loan twice.
    rest = b'"application_id": "a6", "customer": {}, "scoring": {}, "documents": [], "decision_status": "x", "submitted_at": null'
    values = [b'{%s, "loan": {"amount": 1}, "loan": 5}' % rest, b'{%s, "loan": 5, "loan": {"amount": 1}}' % rest]
    moment = dt.datetime(2026, 5, 3, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame([(None, v, "loan_applications", 0, i, moment, 0) for i, v in enumerate(values)], TOPIC_SCHEMA)
    assert [(r.offset, r.reason) for r in m.messages_parse_errors(records).collect()] == [(0, "type_mismatch")]
