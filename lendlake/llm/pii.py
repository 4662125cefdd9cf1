"""Personal data in texts: fixed patterns, and a semi-Markov model for spellings they miss.

The model (a semi-Markov conditional random field) scores whole candidate spans by
features of the complete span.  Dynamic programming over spans of bounded length
chooses boundaries and kinds together.  It learns from the spans that the patterns
find, with cues hidden at random, so it also knows spans that lack one of them, such
as a phone number without its plus sign.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType, StructField, StructType)

KINDS = ("email", "ip", "card", "phone")
#: Parts (runs of digits, runs of letters, other characters) of a candidate span, at most.
SPAN_PARTS = 16
#: Texts that the model is fitted on, at most, and passages of them.
FITTED_TEXTS, FITTED_PASSAGES = 4_000, 1_200
#: Characters shown beside a passage to learn from, and in such an excerpt at most.
EXCERPT_MARGIN, EXCERPT_CHARS = 40, 2_000
#: Score by which a found span must beat leaving its text alone.
MARGIN = 2.0
ROWS_AT_ONCE = 512

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where its run of digits does, so the others are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_PARTS = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
_SENTENCE = re.compile(r"[^ ]\. ")
_DIGITS_AND_MARKS = re.compile(r"[0-9][0-9 ().+/-]*[0-9]")
_NUMBER = re.compile(rf"[+(]?{_DIGITS_AND_MARKS.pattern}")
_SIGN_AND_DOMAIN = re.compile(r"(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)+")
_MAIL = re.compile(rf"[A-Za-z0-9._%+-]+ ?{_SIGN_AND_DOMAIN.pattern}")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def passes_luhn(digits: str) -> bool:
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(twice[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield Span(start, match.end(), "email")
        # What lies before this sign cannot belong to a later address unless it was left over.
        done = match.end() if match else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by start and then in the order of ``KINDS``."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGITS.findall(m[0])) <= 15:
                found.append(Span(m.start(), m.end(), "phone"))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def passages(text: str) -> Iterator[Span]:
    """Stretches of text, without overlap, that hold everything with a possible kind."""
    found = []
    for m in _DIGITS_AND_MARKS.finditer(text):
        if m.end() - m.start() >= 7 and (len(_DIGITS.findall(m[0])) >= 7 or len(re.findall("[0-9]+", m[0])) >= 4):
            found.append((m.start() - (text[m.start() - 1:m.start()] in ("+", "(")), m.end()))
    if "@" in text or "at)" in text or "at]" in text:
        for m in _SIGN_AND_DOMAIN.finditer(text):
            begin = last = m.start() - (text[m.start() - 1:m.start()] == " ")
            while begin > 0 and text[begin - 1] in _LOCAL:
                begin -= 1
            if begin < last:
                found.append((begin, m.end()))
        found.sort()
    start = end = 0
    for begin, stop in found:
        if begin >= end:
            if end:
                yield Span(start, end, "")
            start = begin
        end = max(end, stop)
    if end:
        yield Span(start, end, "")


def excerpts(text: str) -> Iterator[str]:
    """Passages with the text beside them; close ones stay together.  Very long ones are left out."""
    groups: list[list[int]] = []
    for p in passages(text):
        if groups and p.start - groups[-1][1] <= 2 * EXCERPT_MARGIN:
            groups[-1][1] = p.end
        else:
            groups.append([p.start, p.end])
    for start, end in groups:
        if end - start <= EXCERPT_CHARS - 2 * EXCERPT_MARGIN:
            yield text[max(0, start - EXCERPT_MARGIN):end + EXCERPT_MARGIN]


class Candidate(NamedTuple):
    start: int
    end: int
    kinds: list[str]
    features: list[str]


def possible_kinds(span: str) -> list[str]:
    """Kinds that ``span`` can be at all, however likely."""
    if _MAIL.fullmatch(span):
        return ["email"]
    if not _NUMBER.fullmatch(span):
        return []
    groups = re.findall("[0-9]+", span)
    digits = sum(map(len, groups))
    return (["ip"] * (len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups))
            + ["card"] * (12 <= digits <= 19) + ["phone"] * (7 <= digits <= 15))


def candidates(text: str, passage: Span) -> list[Candidate]:
    """Spans of at most ``SPAN_PARTS`` parts that look like an address or a number."""
    parts = [(m.start(), m.end()) for m in _PARTS.finditer(text, passage.start, passage.end)]
    out = []
    for i, (start, _) in enumerate(parts):
        if text[start] not in "+(" and not text[start].isalnum():
            continue
        for _, end in parts[i:i + SPAN_PARTS]:
            span = text[start:end]
            if not span[-1].isalnum():
                continue
            if kinds := possible_kinds(span):
                out.append(Candidate(start, end, kinds, features(text, start, end, kinds[0] == "email")))
    return out


def features(text: str, start: int, end: int, mail: bool) -> list[str]:
    """What the complete span looks like, and what stands beside it."""
    span = text[start:end]
    beside = [("edge" if not c or c.isspace() else "word" if c.isalnum() else "mark")
              for c in (text[start - 1:start], text[end:end + 1])]
    found = ["any", f"left {beside[0]}", f"right {beside[1]}"]
    if mail:
        return [*found, "sign" if "@" in span else "spelled sign",
                "new sentence" if _SENTENCE.search(span) else "one sentence", f"last part {min(len(re.split('[^A-Za-z]', span)[-1]), 5)}"]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    marks = "".join(sorted(set(re.sub("[0-9]", "", span)) - {"+"})) or "none"
    found += [f"{len(digits)} digits", f"{min(len(groups), 6)} groups", f"marks {marks}",
              "plus" if span[0] == "+" else "no plus", f"lengths {' '.join(str(len(g)) for g in groups[:6])}"]
    if len(digits) >= 12 and passes_luhn(digits):
        found.append("checksum")
    if len(groups) == 4 and marks == ".":
        found.append("octets" if all(int(g) < 256 for g in groups) else "no octets")
    return found


Weights = dict[tuple[str, str], float]


def _scored(found: list[Candidate], weights: Weights) -> list[tuple[int, int, str, float, list[str]]]:
    return [(c.start, c.end, k, sum(weights.get((k, f), 0.0) for f in c.features), c.features)
            for c in found for k in c.kinds]


def best_spans(text: str, passage: Span, weights: Weights) -> list[Span]:
    """The set of spans in a passage, without overlap, with the highest total score."""
    ending = defaultdict(list)
    for a, b, kind, score, _ in _scored(candidates(text, passage), weights):
        if score > MARGIN:
            ending[b].append((a, kind, score))
    ends = [passage.start, *sorted(ending)]
    best = {passage.start: (0.0, ())}
    for before, end in zip(ends, ends[1:], strict=False):
        best[end] = best[before]
        for start, kind, score in ending[end]:
            total, chain = best[ends[bisect_right(ends, start) - 1]]
            if total + score > best[end][0]:
                best[end] = (total + score, (chain, Span(start, end, kind)))
    found, chain = [], best[ends[-1]][1]
    while chain:
        chain, span = chain
        found.append(span)
    return found[::-1]


def _gradient_step(scored, gold: set[Span], weights: Weights, rate: float) -> None:
    """Move the weights toward the gold spans' probability among all sets of spans without overlap."""
    points = sorted({p for a, b, *_ in scored for p in (a, b)})
    place = {p: i for i, p in enumerate(points)}
    add = lambda x, y: max(x, y) + math.log1p(math.exp(-abs(x - y)))
    forward, backward = [0.0] * len(points), [0.0] * len(points)
    by_end, by_start = defaultdict(list), defaultdict(list)
    for a, b, _, score, _ in scored:
        by_end[place[b]].append((place[a], score))
        by_start[place[a]].append((place[b], score))
    for i in range(1, len(points)):
        forward[i] = forward[i - 1]
        for start, score in by_end[i]:
            forward[i] = add(forward[i], forward[start] + score)
    for i in range(len(points) - 2, -1, -1):
        backward[i] = backward[i + 1]
        for end, score in by_start[i]:
            backward[i] = add(backward[i], backward[end] + score)
    for a, b, kind, score, found in scored:
        odds = math.exp(min(0.0, forward[place[a]] + score + backward[place[b]] - forward[-1]))
        change = rate * ((Span(a, b, kind) in gold) - odds)
        if abs(change) > 1e-4:
            for f in found:
                weights[kind, f] = weights.get((kind, f), 0.0) * (1 - 1e-3 * rate) + change


def _other_spellings(found: str, kind: str, rng: random.Random) -> list[tuple[str, str]]:
    """(spelling, text after it) that patterns miss, made from what a pattern found; and dates, which are no spelling of it."""
    if kind == "email":
        return [(found, ". Then")]
    if kind != "phone":
        return []
    groups = re.findall("[0-9]+", found)
    local = [mark.join(groups[1:]) for mark in (" ", "-", " - ", ".")] if sum(map(len, groups[1:])) >= 7 else []
    mark, year = rng.choice("/.-"), rng.randint(1950, 2050)
    day = mark.join(map(str, rng.choice(((year, "03", 14), (14, "03", year), (3, 4, year)))))
    return [(found[1:], ""), ("", rng.choice((day, f"{day} - {day}", f"{year} - {year + 1}"))), *((x, "") for x in local)]


def fit(texts: list[str], rounds: int = 4, seed: int = 3) -> Weights:
    """Learn span weights from what the patterns find in ``texts``, also spelled otherwise; a cue is hidden one time in five."""
    rng, examples, others = random.Random(seed), [], []
    for text in texts:
        gold = set(pattern_spans(text))
        examples += [(found, gold) for p in passages(text) if (found := candidates(text, p))]
        for span in sorted(gold)[:FITTED_PASSAGES]:
            before, after = text[max(0, span.start - EXCERPT_MARGIN):span.start], text[span.end:span.end + EXCERPT_MARGIN]
            for spelling, rest in _other_spellings(text[span.start:span.end], span.kind, rng):
                changed, known = before + spelling + rest + after, Span(len(before), len(before + spelling), span.kind)
                others += [(candidates(changed, p), {known}) for p in passages(changed) if p.start <= known.start < p.end]
        if len(examples) >= FITTED_PASSAGES:
            break
    examples += others
    weights: Weights = {}
    for step in range(rounds):
        rng.shuffle(examples)
        for found, gold in examples:
            shown = [c._replace(features=[f for f in c.features if rng.random() > 0.2]) for c in found]
            _gradient_step(_scored(shown, weights), gold, weights, 0.2 / (1 + step))
    return weights


def all_spans(text: str, weights: Weights) -> tuple[list[Span], list[Span]]:
    """(pattern spans, these and the model's further spans that overlap none of them)."""
    base = pattern_spans(text)
    further = [s for p in passages(text) for s in best_spans(text, p, weights)]
    further = [s for s in further if all(s.end <= b.start or b.end <= s.start for b in base)] if base else further
    return base, in_order(base + further) if further else base


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or group of overlapping spans, replaced by its kind, as in ``<email>``."""
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done:span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                               StructField("end", LongType()), StructField("from_pattern", BooleanType())]))


def personal_data(docs: DataFrame) -> DataFrame:
    """Add to every row of ``docs`` (doc_id, text) its personal data.

    New columns: ``pii_spans``, a list of (kind, start, end, from_pattern) in code
    points with the end exclusive, by start; and ``masked_text``, with each span
    replaced by its kind.  Pattern spans of different kinds may overlap; the model's
    spans overlap nothing.

    A null text has no spans and stays null.  The model is fitted on excerpts, of at
    most ``EXCERPT_CHARS`` characters each, from ``FITTED_TEXTS`` texts with digits,
    picked by a hash; without any it adds nothing.  Existing columns with the new names are replaced.
    """
    others = [c for c in docs.columns if c not in ("pii_spans", "masked_text")]
    docs = docs.select(*others)
    sample = (docs.filter(F.col("text").rlike("[0-9]{3}")).select(F.xxhash64("text").alias("picked"),
                                                                  F.col("doc_id").alias("id"))
              .orderBy("picked", "id").limit(FITTED_TEXTS).select("id").distinct())
    def shown(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for text in batch.column("text").to_pylist() for e in excerpts(text or "")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["excerpt"])

    learned = (docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("id"), "left_semi").select("text")
               .mapInArrow(shown, "excerpt string").orderBy(F.xxhash64("excerpt"), "excerpt").limit(FITTED_TEXTS).collect())
    weights = fit([r.excerpt for r in learned])

    def find(batches) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("from_pattern", pa.bool_())]))
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(begin, ROWS_AT_ONCE)
                spans, texts = [], []
                for text in part.column("text").to_pylist():
                    base, found = all_spans(text or "", weights)
                    known = set(base)
                    spans.append([(s.kind, s.start, s.end, s in known) for s in found])
                    texts.append(masked(text, found) if found else text)
                spans = [[dict(zip(("kind", "start", "end", "from_pattern"), s, strict=True)) for s in x] for x in spans]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, kind), pa.array(texts, pa.string())],
                                                 names=[*others, "pii_spans", "masked_text"])

    return docs.mapInArrow(find, StructType([*docs.schema.fields, StructField("pii_spans", _SPANS),
                                             StructField("masked_text", StringType())]))
