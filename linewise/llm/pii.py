"""Personal data in texts: checked patterns, and a semi-Markov model for the rest.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
with a fixed notation. What people write otherwise is left to a semi-Markov
conditional random field. It scores whole candidate spans (their shape, digits
and neighbouring words), and dynamic programming picks the best boundaries and
types together. It runs only around words that hold a digit or an ``@``.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*PATTERN_KINDS, "secret", "iban", "ssn"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LONGEST = 4  # words of a span
CONTEXT = 3  # words looked at on either side of a word with a digit or "@"
MARK = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
EDGES = "\"'`.,;:!?()[]{}<>*$#%&|=/"

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their ``@`` so that long runs without one cost nothing."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end, "email"
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """All checked patterns, by start and kind."""
    spans = list(emails(text))
    if MARK.search(text):
        spans += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = digits_of(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
        spans += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(spans, key=order)


def order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def shape(span: str) -> str:
    """Runs of digits, capitals and small letters as one sign each, other signs as they are."""
    return re.sub(r"(.)\1+", r"\1", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "9", span))))[:24]


def span_features(span: str, before: str, after: str) -> tuple[str, ...]:
    """:func:`features`, kept for the next time unless the words are long."""
    return (features if len(span) + len(before) + len(after) > 100 else kept_features)(span, before, after)


def features(span: str, before: str, after: str) -> tuple[str, ...]:
    """What the model knows about a span and its neighbours."""
    digits = digits_of(span)
    letters = sum(c.isalpha() for c in span)
    return (
        "bias",
        f"shape {shape(span)}",
        f"digits {min(len(digits), 24)}",
        f"size {min(len(span) // 4, 12)}",
        f"words {span.count(' ')}",
        f"mixed {bool(digits) and bool(letters)} {min(len(span) // 10, 4)}",
        f"before {before}",
        f"before {before} {min(len(digits) // 3, 6)}",
        f"after {after}",
    )


kept_features = lru_cache(maxsize=20_000)(features)


class SpanModel:
    """Semi-Markov conditional random field over the words of a passage."""

    def __init__(self):
        self.weights: defaultdict[tuple[str, str], float] = defaultdict(float)

    def segments(self, words: list[str]) -> Iterator[list[tuple[int, str | None, tuple[str, ...]]]]:
        """For each end place, the segments that may end there: start, kind, features.

        A segment without a kind is one ordinary word and scores 0. They come
        one place at a time, as those of a long passage would fill the memory.
        """
        for end in range(1, len(words) + 1):
            own = [(end - 1, None, ())]
            for start in range(max(0, end - LONGEST), end):
                if not (MARK.search(words[start]) or words[start][0] in "+(") or not MARK.search(words[end - 1]):
                    continue
                before = words[start - 1].strip(EDGES).lower() if start else ""
                if not before and start > 1:
                    before = words[start - 2].strip(EDGES).lower()
                after = words[end].strip(EDGES).lower() if end < len(words) else ""
                found = span_features(" ".join(words[start:end]).strip(EDGES), before, after)
                own += [(start, kind, found) for kind in KINDS]
            yield own

    def score(self, kind: str | None, features: tuple[str, ...]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def best(self, words: list[str]) -> list[tuple[int, int, str]]:
        """The most probable segmentation's spans: first word, word after the last, kind."""
        best: list[tuple[float, int, str | None]] = [(0.0, 0, None)]
        for own in self.segments(words):
            best.append(max((best[s][0] + self.score(k, f), s, k or "") for s, k, f in own))
        spans, end = [], len(words)
        while end:
            _, start, kind = best[end]
            if kind:
                spans.append((start, end, kind))
            end = start
        return spans[::-1]

    def learn(self, words: list[str], truth: set[tuple[int, int, str]], rate: float) -> None:
        """One step up the gradient of the log-likelihood: seen features less expected ones."""
        segments = list(self.segments(words))
        scores = [[self.score(k, f) for _, k, f in own] for own in segments]
        total = lambda logs: (top := max(logs)) + math.log(sum(math.exp(x - top) for x in logs))
        forward = [0.0]
        for own, values in zip(segments, scores):
            forward.append(total([forward[s] + v for (s, _, _), v in zip(own, values)]))
        into: list[list[float]] = [[] for _ in words] + [[0.0]]
        backward = [0.0] * (len(words) + 1)
        for end in range(len(words), 0, -1):
            backward[end] = total(into[end])
            for (start, _, _), value in zip(segments[end - 1], scores[end - 1]):
                into[start].append(backward[end] + value)
        for end, (own, values) in enumerate(zip(segments, scores), 1):
            for (start, kind, features), value in zip(own, values):
                if kind:
                    share = math.exp(forward[start] + value + backward[end] - forward[-1])
                    step = rate * (((start, end, kind) in truth) - share)
                    if abs(step) > 1e-4:
                        for f in features:
                            self.weights[kind, f] += step


def examples(n: int, seed: int) -> Iterator[tuple[list[str], set[tuple[int, int, str]]]]:
    """Invented passages with known spans, to learn from; all values are random."""
    rng = random.Random(seed)
    number = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
    code = lambda k, signs: "".join(rng.choices(signs, k=k))
    cues = {
        "email": ["email", "mail", "contact", ""],
        "ip": ["ip", "host", "server", "from", ""],
        "card": ["card", "visa", "number", ""],
        "phone": ["call", "phone", "tel", "mobile", "fax", ""],
        "secret": ["token =", "key =", "secret:", "password:", "api_key =", ""],
        "iban": ["iban", "account", ""],
        "ssn": ["ssn", "ssn:", "social security number"],
    }
    values = {
        "email": lambda: f"{word()}.{number(2)}@{word()}.com",
        "ip": lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        "card": lambda: rng.choice([number(16), " ".join(number(4) for _ in range(4))]),
        "phone": lambda: rng.choice(["+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "+49 {} {}{}"]).format(number(3), number(3), number(4)),
        "secret": lambda: '"' * (q := rng.randint(0, 1)) + code(rng.choice([24, 32, 40, 40]), rng.choice(["0123456789abcdef", "0123456789ABCDEF", "ABCdefGHIjkl0123456789"])) + '"' * q,
        "iban": lambda: f"{code(2, 'DEFRGB')}{number(20)}",
        "ssn": lambda: f"{number(3)}-{number(2)}-{number(4)}",
    }
    plain = [
        lambda: str(rng.randint(1900, 2030)), lambda: number(rng.randint(1, 5)), lambda: f"{number(1)}.{number(1)}",
        lambda: f"${number(3)}.{number(2)}", lambda: f"{number(2)}:{number(2)}", lambda: f"{number(4)}-{number(2)}-{number(2)}",
        lambda: f"{number(1)},{number(3)},{number(3)}", lambda: f"v{number(1)}.{number(1)}.{number(1)}", lambda: f"@{word()}",
        lambda: f"{word()}{number(1)}", lambda: f"{number(2)}%", lambda: f"{number(3)}-{number(3)}",
    ]
    for _ in range(n):
        words, spans = [word() for _ in range(rng.randint(0, 3))], set()
        for _ in range(rng.randint(1, 2)):
            if rng.random() < 0.5:
                words.append(rng.choice(plain)())
            else:
                kind = rng.choice(KINDS)
                words += rng.choice(cues[kind]).split()
                value = (values[kind]() + rng.choice(["", "", ".", ","])).split()
                spans.add((len(words), len(words) + len(value), kind))
                words += value
            words += [word() for _ in range(rng.randint(1, 3))]
        yield words, spans


@lru_cache(maxsize=1)
def trained_model(n_examples: int = 1500, rounds: int = 3) -> SpanModel:
    """A model learned from invented passages."""
    model = SpanModel()
    for k in range(rounds):
        for words, spans in examples(n_examples, seed=1):
            model.learn(words, spans, rate=0.3 / (1 + k))
    return model


def context_start(text: str, at: int) -> int:
    """Where the :data:`CONTEXT` words before the word at ``at`` start."""
    reach = 200
    while True:
        earliest = max(0, at - reach)
        starts = [m.start() for m in TOKEN.finditer(text, earliest, at + 1)]
        if not earliest or len(starts) > CONTEXT + 1:  # the first may be the rest of a word
            return starts[-CONTEXT - 1 :][0]
        reach *= 2


def passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """Word offsets of the passages around words with a digit or an ``@``.

    A passage ends where :data:`CONTEXT` words without either follow. The next
    one may begin with these words again, but no word with a digit or an ``@``
    is in two passages.
    """
    end = 0
    while mark := MARK.search(text, end):
        near, plain = [], 0
        for m in TOKEN.finditer(text, context_start(text, mark.start())):
            near.append(m.span())
            plain = 0 if m.end() <= mark.start() or MARK.search(m[0]) else plain + 1
            if plain == CONTEXT:
                break
        yield near
        end = near[-1][1]


def model_spans(text: str, model: SpanModel, taken: list[Span]) -> list[Span]:
    """Spans that the model finds beside those ``taken``."""
    spans, borders = [], []
    for start, end, _ in sorted(taken):
        # Borders of the taken spans, overlapping ones joined.
        if borders and start <= borders[-1]:
            borders[-1] = max(borders[-1], end)
        else:
            borders += [start, end]
    for near in passages(text):
        words = [text[s:e] for s, e in near]
        for first, last, kind in model.best(words):
            start, end = near[first][0], near[last - 1][1]
            while start < end and text[start] in EDGES and text[start] != "(":
                start += 1
            while start < end and text[end - 1] in EDGES:
                end -= 1
            place = bisect_right(borders, start)
            if start < end and place % 2 == 0 and (place == len(borders) or end <= borders[place]):
                spans.append((start, end, kind))
    return spans


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``checked`` and ``spans``: arrays of ``kind``, ``start``, ``end`` (code points, end exclusive).

    ``checked`` holds the pattern matches, ``spans`` those and the model's
    spans, by start. A null text has none.
    """
    return with_findings(docs, text).select("*", "_found.*").drop("_found")


def with_findings(docs: DataFrame, text: str) -> DataFrame:
    """Add the struct ``_found`` of what :func:`find_personal_data` adds."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(trained_model().weights))
    spans = "array<struct<kind: string, start: long, end: long>>"

    @F.pandas_udf(f"struct<checked: {spans}, spans: {spans}>")
    def found(texts: pd.Series) -> pd.DataFrame:
        model, rows = SpanModel(), []
        model.weights = shared.value
        listed = lambda spans: [(kind, start, end) for start, end, kind in sorted(spans, key=order)]
        for value in texts:
            checked = pattern_spans(value or "")
            rows.append((listed(checked), listed([*checked, *model_spans(value or "", model, checked)])))
        return pd.DataFrame(rows, columns=["checked", "spans"])

    return docs.withColumn("_found", found(text))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders; null texts stay null."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        read = lambda s: [(x["start"], x["end"], x["kind"]) for x in s]
        return pd.Series([t if t is None or not len(s) else masked(t, read(s)) for t, s in zip(texts, spans)], dtype=object)

    found = with_findings(docs, "text").withColumn("text", replaced("text", "_found.spans"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.size("_found.spans") > 0, length).otherwise(F.col("n_chars")))
    return found.select(docs.columns)
