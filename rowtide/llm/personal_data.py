"""Finding e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Plain patterns find what is written in the usual way. A semi-Markov conditional
random field finds more: it looks at stretches of text that may hold such data,
scores whole candidate spans by what they contain and what surrounds them, and
chooses the best set of spans that do not overlap, with their kinds. Spans have a
bounded number of tokens, so the time follows the length of the text.

The field is trained on what the patterns find in a sample of the corpus, also
rewritten the way people disguise such data, and on stretches without any.
"""

from __future__ import annotations

import bisect
import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.texts import map_texts
from rowtide.session import stored

KINDS = ["email", "ip", "card", "phone"]
# Stretches of the corpus to learn from: with and without data that the patterns know.
TRAINING_STRETCHES = 400
# Tokens that a span may have, and characters that a stretch to learn from may have.
MAX_TOKENS, MAX_LEARNED_CHARS = 24, 120
EPOCHS, RATE, DECAY = 60, 0.5, 1e-3

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part) < 4 and int(part) < 256 for part in (p.lstrip("0") or "0" for p in text.split(".")))


def pattern_spans(text: str) -> list[list[tuple[int, int]]]:
    """For each kind, the leftmost spans ``(start, end)`` that its pattern and its checks accept."""
    emails, end = [], 0
    for match in _DOMAIN.finditer(text):
        # The name before the at sign; it never holds another one.
        at = match.start()
        first = max(end, text.rfind("@", end, at) + 1)
        start = first + len(text[first:at].rstrip(_LOCAL))
        if start < at:
            end = match.end()
            emails.append((start, end))
    cards, phones = [], []
    for pattern, low, high, found in ((_CARD, 16, 19, cards), (_PHONE, 8, 15, phones)):
        for match in pattern.finditer(text):
            if match.end() - match.start() >= low:
                digits = _NOT_DIGITS.sub("", match[0])
                if low <= len(digits) <= high and (pattern is _PHONE or passes_luhn(digits)):
                    found.append(match.span())
    return [emails, [m.span() for m in _IP.finditer(text) if _is_ip(m[0])], cards, phones]


# Stretches that may hold a span: numbers close to each other, or words around an at sign and dots, spelled or not.
_NUMBERS = re.compile(r"(?<![^\W_])[+(]{0,2}[0-9]++(?:[^\w\n]{1,3}[0-9]++)*+")
_AT = r"(?:\s?@\s?|\s?[\[({]\s?(?:at|@)\s?[\])}]\s?|\sat\s)"
_DOT = r"(?:\.|\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s)"
_ADDRESS = re.compile(rf"{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)+", re.IGNORECASE)
_AT_SIGN = re.compile(_AT, re.IGNORECASE)
_MORE = re.compile(rf"{_DOT}?[A-Za-z0-9]", re.IGNORECASE)
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s|.", re.DOTALL)
MIN_DIGITS = 7


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Where ``text`` may hold personal data."""
    end = 0
    for match in _ADDRESS.finditer(text):
        first = max(end, match.start() - 64)
        start = first + len(text[first:match.start()].rstrip(_LOCAL))
        if start < match.start():
            end = match.end()
            yield start, end
    for match in _NUMBERS.finditer(text):
        if match.end() - match.start() >= MIN_DIGITS:
            yield match.span()


class Candidates(NamedTuple):
    """Spans that may be chosen in a stretch: token bounds, and one value for each feature."""

    places: list[int]
    spans: list[tuple[int, int]]
    features: list[tuple]


def _bucket(n: int, *limits: int) -> int:
    return sum(n >= limit for limit in limits)


def _features(text: str, start: int, end: int) -> tuple:
    """What a whole span contains and what stands around it."""
    span = text[start:end]
    digits = _NOT_DIGITS.sub("", span)
    letters = re.sub(r"[\W\d_]+", "", span)
    numbers = [n for n in _NOT_DIGITS.split(span) if n]
    before, after = text[start - 1:start], text[end:end + 1]
    at = _AT_SIGN.search(span)
    address = bool(at and at.start() and re.fullmatch(rf"[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+", span[at.end():], re.IGNORECASE)
                   and re.fullmatch(r"[\w.%+-]+", span[:at.start()]))
    if address:  # then its numbers say nothing
        digits, numbers = "", []
    size = _bucket(len(digits), 7, 8, 10, 12, 14, 16, 20)
    card = 16 <= len(digits) <= 19 and passes_luhn(digits)
    four = len(numbers) == 4 and all(len(n) < 4 and int(n) < 256 for n in numbers)
    marks = "" if address else "".join(sorted(set(re.sub(r"[\w\s]+", "", span))))[:4]
    lead = "+" if span[0] == "+" else "00" if span[:2] == "00" else "(" if span[0] == "(" else ""
    return (
        ("address", address, bool(_MORE.match(text, end))), ("digits", size, bool(letters)), ("card", card, _bucket(len(numbers), 2, 5, 6)),
        ("four", four, "." in marks, bool(letters)), ("marks", marks), ("lead", lead, size),
        ("groups", min(len(numbers), 6), lead), ("before", before.isalnum(), before in "+(.-@" and before != ""),
        ("after", after.isalnum(), after == ")"), ("ends", span[-1].isalnum(), span[0].isalnum() or lead != ""))


def candidates(text: str, start: int, end: int) -> Candidates:
    """All spans of at most ``MAX_TOKENS`` tokens that hold an at sign, spelled or not, or enough digits."""
    places = [start, *(m.end() for m in _TOKEN.finditer(text, start, end))]
    spans, features = [], []
    for i in range(len(places) - 1):
        if not text[places[i]].isspace():
            for j in range(i + 1, min(i + MAX_TOKENS, len(places) - 1) + 1):
                part = text[places[i]:places[j]]
                if not part[-1].isspace() and (sum(map(str.isdigit, part)) >= MIN_DIGITS or _AT_SIGN.search(part)
                                               or len(_NOT_DIGITS.findall(part)) == 3):
                    spans.append((i, j))
                    features.append(_features(text, places[i], places[j]))
    return Candidates(places, spans, features)


class SpanField(NamedTuple):
    """A weight for each kind and each value of a feature."""

    weights: dict[tuple, np.ndarray]

    def scores(self, features: list[tuple]) -> np.ndarray:
        # Values never seen in training speak against a span.
        unseen = np.full(len(KINDS), -1.0)
        return np.array([sum(self.weights.get(value, unseen) for value in row) for row in features])

    def spans(self, text: str, start: int, end: int) -> list[tuple[str, int, int]]:
        """The best spans ``(kind, start, end)`` of a stretch; none where leaving the text alone scores best."""
        places, spans, features = candidates(text, start, end)
        if not spans:
            return []
        scores = self.scores(features)
        ending: dict[int, list[int]] = {}
        for n, (_, j) in enumerate(spans):
            ending.setdefault(j, []).append(n)
        best, chosen = [0.0] * len(places), [None] * len(places)
        tops, kinds = scores.max(axis=1).tolist(), scores.argmax(axis=1).tolist()
        for j in range(1, len(places)):
            best[j] = best[j - 1]
            for n in ending.get(j, ()):
                if best[spans[n][0]] + tops[n] > best[j]:
                    best[j], chosen[j] = best[spans[n][0]] + tops[n], n
        found, j = [], len(places) - 1
        while j:
            n = chosen[j]
            if n is None:
                j -= 1
            else:
                found.append((KINDS[kinds[n]], places[spans[n][0]], places[j]))
                j = spans[n][0]
        return found[::-1]


def _marginals(size: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """The probability of each span with each kind, over all ways to cut ``size`` tokens into spans and single tokens."""
    weight = np.exp(np.minimum(scores, 30))
    total = weight.sum(axis=1).tolist()
    before, after = [1.0] + [0.0] * size, [0.0] * size + [1.0]
    ending, beginning = [[] for _ in range(size + 1)], [[] for _ in range(size + 1)]
    for n, (i, j) in enumerate(spans):
        ending[j].append((i, total[n]))
        beginning[i].append((j, total[n]))
    for j in range(1, size + 1):
        before[j] = before[j - 1] + math.fsum(before[i] * w for i, w in ending[j])
    for i in range(size - 1, -1, -1):
        after[i] = after[i + 1] + math.fsum(after[j] * w for j, w in beginning[i])
    return weight * np.array([before[i] * after[j] / before[size] for i, j in spans])[:, None]


def _disguised(kind: str, span: str, turn: int) -> str:
    """``span`` as people write it to hide it from patterns, or in another custom."""
    if kind == "email":
        at, dot = [(" at ", " dot "), ("[at]", "[dot]"), (" (at) ", "."), (" @ ", "."), ("(at)", "(dot)")][turn % 5]
        return span.replace("@", at).replace(".", dot)
    if kind == "ip":
        return span.replace(".", ["[.]", " . ", "(.)"][turn % 3])
    digits = _NOT_DIGITS.sub("", span)
    if kind == "card":
        return [".", " - ", "/", "  "][turn % 4].join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return ["00" + digits, f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"+{digits[:-7]}/{digits[-7:]}"][turn % 3]


def _decoy(digits: str, turn: int) -> str:
    """Numbers that are no personal data, made of some digits: a time, an amount, a book's number, a list, a version."""
    d = digits.ljust(14, "7")
    return [f"{d[:4]}-{d[4:6]}-{d[6:8]} {d[8:10]}:{d[10:12]}:{d[12:14]}", f"{d[0]},{d[1:4]},{d[4:7]}.{d[7:9]}",
            f"978-{d[0]}-{d[1:3]}-{d[3:9]}-{d[9]}", f"{d[:2]}, {d[2:5]}, {d[5:7]}, {d[7:10]}", f"{d[0]}.{d[1]}.{d[2:4]}-{d[4:8]}",
            f"{d[:2]}/{d[2:4]}/{d[4:8]} {d[8:10]}:{d[10:12]}"][turn % 6]


def train_field(found: list[str]) -> SpanField:
    """Fit the field to stretches of text; the patterns say what they hold. Without any data in them, it finds nothing."""
    examples = []
    for text in found:
        turn = zlib.crc32(text.encode())
        known = [(kind, *span) for kind, spans in zip(KINDS, pattern_spans(text), strict=True) for span in spans]
        examples.append((text, known))
        if len(known) == 1:
            kind, start, end = known[0]
            hidden = _disguised(kind, text[start:end], turn)
            examples.append((text[:start] + hidden + text[end:], [(kind, start, start + len(hidden))]))
            if kind != "email":
                digits = _NOT_DIGITS.sub("", text[start:end])
                examples.append((text[:start] + _decoy(digits, turn) + text[end:], []))
    rows, gold, bounds = [], [], []
    for text, known in examples:
        for start, end in stretches(text):
            places, spans, features = candidates(text, start, end)
            wanted = {(a, b): KINDS.index(kind) for kind, a, b in known}
            if spans:
                bounds.append((len(rows), len(places) - 1, spans))
                rows += features
                gold += [wanted.get((places[i], places[j]), -1) for i, j in spans]
    if not rows or max(gold) < 0:
        return SpanField({})
    values = {value: n for n, value in enumerate(dict.fromkeys(value for row in rows for value in row))}
    table = np.array([[values[value] for value in row] for row in rows])
    gold = np.array(gold)
    target = np.zeros((len(rows), len(KINDS)))
    target[gold >= 0, gold[gold >= 0]] = 1
    weights, squares = np.zeros((len(values), len(KINDS))), np.full((len(values), len(KINDS)), 1e-6)
    for _ in range(EPOCHS):
        scores = weights[table].sum(axis=1)
        slope = target - np.concatenate([_marginals(size, spans, scores[at:at + len(spans)]) for at, size, spans in bounds])
        step = np.stack([np.bincount(table.ravel(), np.repeat(column, table.shape[1]), len(values)) for column in slope.T], axis=1)
        step -= DECAY * len(bounds) * weights
        squares += step ** 2
        weights += RATE * step / np.sqrt(squares)
    return SpanField({value: weights[n] for value, n in values.items()})


def _sampled_stretches(docs: DataFrame, size: int) -> list[str]:
    """At most ``size`` short stretches that hold what the patterns know, and as many others, chosen by hash."""
    def sample(texts: pa.Array) -> list[pa.Array]:
        found = []
        for text in texts.to_pylist():
            parts = {text[max(a - 1, 0):b + 1] for a, b in stretches(text or "") if b - a <= MAX_LEARNED_CHARS}
            found.append([{"part": part, "known": any(pattern_spans(part))} for part in sorted(parts)])
        return [pa.array(found, pa.list_(pa.struct([("part", pa.string()), ("known", pa.bool_())])))]

    texts = docs.select("text", F.lit(0).alias("none"))
    parts = (map_texts(texts, sample, "found array<struct<part string, known boolean>>", ["none"])
             .select(F.inline("found")).distinct())
    parts = stored(parts, "stretches")
    chosen = [parts.filter(F.col("known") == known).orderBy(F.xxhash64("part"), "part").limit(size) for known in (True, False)]
    return [row.part for row in chosen[0].unionByName(chosen[1]).collect()]


def find_spans(text: str, field: SpanField) -> tuple[list[list[tuple[int, int]]], list[list[tuple[int, int]]]]:
    """The spans of each kind that the patterns find, and these with what the field adds between them."""
    known = pattern_spans(text)
    taken = sorted(span for spans in known for span in spans)
    added = [list(spans) for spans in known]
    if field.weights:
        for start, end in stretches(text):
            at = bisect.bisect_right(taken, (start, end))
            if not any(a <= start and end <= b for a, b in taken[max(at - 1, 0):at + 1]):
                for kind, a, b in field.spans(text, start, end):
                    at = bisect.bisect_left(taken, (b, b))
                    if all(other_end <= a for _, other_end in taken[max(at - len(KINDS), 0):at]):
                        added[KINDS.index(kind)].append((a, b))
    return known, [sorted(set(spans)) for spans in added]


def written_spans(spans: list[list[tuple[int, int]]]) -> str:
    """Spans as ``kind:start:end``, by kind and then start, with commas between them."""
    return ",".join(f"{kind}:{a}:{b}" for kind, found in zip(KINDS, spans, strict=True) for a, b in found)


def personal_data(docs: DataFrame, carry: list[str] | None = None, stretches_to_learn: int = TRAINING_STRETCHES) -> DataFrame:
    """``row`` (the columns ``carry``, or all) with the personal data in each text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the spans that the
    patterns find; ``known_spans`` lists them, and ``spans`` also those that the
    field adds, as ``kind:start:end`` in code points. Added spans never overlap known
    ones. The field learns from ``stretches_to_learn`` stretches with known data in
    them and as many others. A null text counts as empty and has no spans. Each row
    is scored by itself, repeated ones too, and columns may have any name.
    """
    field = docs.sparkSession.sparkContext.broadcast(train_field(_sampled_stretches(docs, stretches_to_learn)))

    def search(texts: pa.Array) -> list[pa.Array]:
        found = [find_spans(text or "", field.value) for text in texts.to_pylist()]
        counts = [pa.array([len(known[k]) for known, _ in found], pa.int64()) for k in range(len(KINDS))]
        return [*counts, *(pa.array([written_spans(pair[i]) for pair in found], pa.string()) for i in (0, 1))]

    return map_texts(docs, search, "n_email long, n_ip long, n_card long, n_phone long, known_spans string, spans string", carry)


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts, a checksum of the plain finds, and all spans."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    return found.select("row.doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("known_spans", 256).alias("base_sha256"), "spans")
