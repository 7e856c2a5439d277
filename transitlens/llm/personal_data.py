"""Personal data in texts: e-mail and network addresses, payment cards and phone numbers.

Fixed patterns find the common spellings. A semi-Markov conditional random field adds others,
such as phone numbers without a plus sign. It scores whole spans of up to ``MAX_TOKENS`` tokens
by their digits, separators, check sums and neighbours, and a dynamic program over the tokens
chooses boundaries and kinds together. Its weights are learned from spans that the patterns
find in a bounded sample of the documents, some of them respelled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 16
SAMPLE_DOCUMENTS = 1_000
SAMPLE_CHARACTERS = 10_000
SPANS = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HIT = re.compile(r"[0-9@][0-9@ ().+-]*")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)
_NOT_DIGIT = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start."""
    found, done, at = [], 0, text.find("@")
    previous = -1
    while at >= 0:
        low = max(done, previous + 1)
        start = low + len(text[low:at].rstrip(_LOCAL))
        if start < at and (domain := _DOMAIN.match(text, at)):
            found.append(("email", start, domain.end()))
            done = domain.end()
        previous, at = at, text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        if _is_ip(match[0]):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def zones(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at signs, apart by more than a span's possible margin."""
    start = end = -1
    for hit in _HIT.finditer(text):
        a, b = max(0, hit.start() - 40), min(len(text), hit.end() + 40)
        if a > end:
            if start >= 0:
                yield start, end
            start = a
        end = b
    if start >= 0:
        yield start, end


def features(text: str, start: int, end: int) -> np.ndarray | None:
    """What a whole span looks like; None if it can't be personal data."""
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span)
    at = span.count("@")
    if at > 1 or not at and (len(digits) < 8 or len(digits) > 19 or re.search(r"[^0-9 ().+-]", span)) or span != span.strip(" .-)"):
        return None
    before, after = text[start - 1:start], text[end:end + 1]
    groups = re.findall("[0-9]+", span)
    n = len(digits)
    return np.array([
        1.0, at, at and bool(_DOMAIN.search(span)), at and " " in span,
        span.count(".") == 3 and len(groups) == 4 and _is_ip(".".join(groups)) and not at,
        n >= 16 and luhn(digits), 8 <= n <= 9, 10 <= n <= 12, 13 <= n <= 15, n >= 16,
        span[0] == "+", "(" in span, len(groups) == 1, 3 <= len(groups) <= 5, len(set(re.findall("[^0-9]", span))) > 3,
        before.isalnum() or before in ("_", "=", "+", "("), after.isalnum() or after in ("_", "="),
    ], float)


class SpanField:
    """The random field: one weight for each kind and feature; text outside spans scores zero."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = weights

    @staticmethod
    def candidates(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
        """Token boundaries of a zone, spans between them, and the spans' features."""
        cuts = [start, *(m.end() for m in _TOKEN.finditer(text, start, end))]
        spans, rows = [], []
        for i in range(len(cuts) - 1):
            if text[cuts[i]].isalnum() or text[cuts[i]] in "+(":
                for j in range(i + 1, min(len(cuts), i + MAX_TOKENS + 1)):
                    if (row := features(text, cuts[i], cuts[j])) is not None:
                        spans.append((i, j))
                        rows.append(row)
        return cuts, spans, np.array(rows)

    def best(self, text: str) -> list[Span]:
        """The highest-scoring set of spans that don't overlap."""
        found = []
        for start, end in zones(text) if self.weights is not None else ():
            cuts, spans, rows = self.candidates(text, start, end)
            if not spans:
                continue
            scores = rows @ self.weights.T
            ending: dict[int, list[int]] = {}
            for s, (_, j) in enumerate(spans):
                ending.setdefault(j, []).append(s)
            total, chosen = [0.0] * len(cuts), [None] * len(cuts)
            for j in range(1, len(cuts)):
                total[j] = total[j - 1]
                for s in ending.get(j, ()):
                    value = total[spans[s][0]] + scores[s].max()
                    if value > total[j]:
                        total[j], chosen[j] = value, s
            j = len(cuts) - 1
            while j > 0:
                if chosen[j] is None:
                    j -= 1
                else:
                    i = spans[chosen[j]][0]
                    found.append((KINDS[int(scores[chosen[j]].argmax())], cuts[i], cuts[j]))
                    j = i
        return found

    def fit(self, texts: list[str], steps: int = 150, rate: float = 0.5, decay: float = 0.002) -> SpanField:
        """Climb the likelihood of the patterns' spans in ``texts``."""
        # Zones of one shape, such as a lone phone number, are one example with a count.
        shapes: dict[tuple, int] = {}
        for text in texts:
            truth = {(a, b): KINDS.index(kind) for kind, a, b in pattern_spans(text)}
            for start, end in zones(text):
                cuts, spans, rows = self.candidates(text, start, end)
                if spans:
                    right = tuple(truth.get((cuts[i], cuts[j]), -1) for i, j in spans)
                    place = {cut: n for n, cut in enumerate(sorted({i for span in spans for i in span}))}
                    shape = (len(place), tuple((place[i], place[j]) for i, j in spans), rows.tobytes(), right)
                    shapes[shape] = shapes.get(shape, 0) + 1
        examples = [(n, spans, np.frombuffer(rows).reshape(len(spans), -1), np.array(right), count)
                    for (n, spans, rows, right), count in shapes.items()]
        if not examples:
            return self
        self.weights = np.zeros((len(KINDS), examples[0][2].shape[1]))
        for _ in range(steps):
            slope = np.zeros_like(self.weights)
            for n, spans, rows, right, count in examples:
                chance = self._chances(n, spans, rows @ self.weights.T)
                chance[np.flatnonzero(right >= 0), right[right >= 0]] -= 1
                slope -= count * (chance.T @ rows)
            self.weights += rate * (slope / sum(shapes.values()) * 4 - decay * self.weights)
        return self

    @staticmethod
    def _chances(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
        """Probability of every span and kind, from the sums over all segmentations."""
        whole = np.logaddexp.reduce(scores, axis=1).tolist()
        left, right = [0.0] * n, [0.0] * n
        starting: list[list[int]] = [[] for _ in range(n)]
        ending: list[list[int]] = [[] for _ in range(n)]
        for s, (i, j) in enumerate(spans):
            starting[i].append(s)
            ending[j].append(s)
        add = lambda terms: (top := max(terms)) + math.log(sum(math.exp(t - top) for t in terms))
        for j in range(1, n):
            left[j] = add([left[j - 1], *(left[spans[s][0]] + whole[s] for s in ending[j])])
        for i in range(n - 2, -1, -1):
            right[i] = add([right[i + 1], *(right[spans[s][1]] + whole[s] for s in starting[i])])
        outside = np.array([left[i] + right[j] for i, j in spans]) - left[-1]
        return np.exp(scores + outside[:, None])


def respelled(text: str) -> str:
    """The text with another spelling of some numbers: phones without +1, cards in groups."""
    text = re.sub(r"\+1 (?=\()", "+1-", text)
    return re.sub(r"(?<![0-9])([0-9]{4})([0-9]{4})([0-9]{4})([0-9]{4})(?![0-9])", r"\1-\2-\3-\4", text)


def learn(docs: DataFrame, text: Column, sample: int = SAMPLE_DOCUMENTS) -> SpanField:
    """A field learned from at most ``sample`` distinct texts that hold a long number or an at sign."""
    rows = docs.select(text.alias("text")).where(F.length("text") <= SAMPLE_CHARACTERS)
    rows = rows.where(F.col("text").rlike("@|[0-9][0-9 ().-]{6}")).withColumn("hash", F.xxhash64("text"))
    # Copies are dropped by hash first, so that only the sample's texts are shuffled.
    first = rows.select("hash").distinct().orderBy("hash").limit(sample)
    rows = rows.join(F.broadcast(first), "hash", "left_semi").distinct().orderBy("hash", "text").limit(sample)
    texts = [row.text for row in rows.collect()]
    return SpanField().fit([*texts, *map(respelled, texts[::2])])


def find(text: Column, field: SpanField) -> Column:
    """All spans of a text column: the patterns' and, where these leave room, the field's.

    Spans are code points, end exclusive, ordered by kind and start. Null and empty texts have none.
    """

    def spans_of(text: str) -> list[dict]:
        if not _HIT.search(text):
            return []
        base = pattern_spans(text)
        more = [s for s in field.best(text) if all(s[2] <= a or s[1] >= b for _, a, b in base)]
        spans = sorted([(*s, True) for s in base] + [(*s, False) for s in more], key=lambda s: (KINDS.index(s[0]), s[1]))
        return [dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in spans]

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(spans_of)

    return found(F.coalesce(text, F.lit("")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            parts, done = [], 0
            for span in sorted(found, key=lambda s: s["start"]) if found is not None else ():
                if span["start"] >= done:
                    parts += [text[done:span["start"]], f"[{span['kind']}]"]
                done = max(done, span["end"])
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return redacted(text, spans)
