"""Removal of benchmark passages from a corpus.

All benchmark items go into one generalised suffix automaton over words. A
document's words are streamed through it; the automaton always knows the
longest run of words, ending at the current one, that occurs in some item.
Where that run covers a window (``window`` consecutive words of an item, or a
whole shorter item), the window's words are marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.llm.words import split_words
from linewise.session import checkpointed

# Benchmark text that one automaton holds, in about 250 times the memory; more text makes more passes.
BLOCK_BYTES = 512 << 10

# A word as it stands in a text, capitals included; numbered as split_words does.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with their windows marked."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.steps: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        windows: dict[tuple[int, int], set] = {}
        for name, words in items:
            size = min(window, len(words))
            state = run = 0
            for word in words:
                state, run = self.steps[state][word], run + 1
                if run >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    run = min(run, self.length[state])
                    windows.setdefault((state, size), set()).add(name)
        self.ends: list[tuple] = [()] * len(self.steps)
        own: dict[int, list] = {}
        for (state, size), names in windows.items():
            own.setdefault(state, []).append((size, frozenset(names)))
        for state in sorted(range(1, len(self.steps)), key=self.length.__getitem__):
            self.ends[state] = (*self.ends[self.link[state]], *own.get(state, ()))

    def _state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.steps[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.steps[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def _split(self, last: int, word: bytes, target: int) -> int:
        """A state for the shorter sequences of ``target``, which now end in more places."""
        short = self._state(dict(self.steps[target]), self.link[target], self.length[last] + 1)
        self.link[target] = short
        while last >= 0 and self.steps[last].get(word) == target:
            self.steps[last][word] = short
            last = self.link[last]
        return short

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged spans ``[start, end)`` of marked words, and the items whose windows occur."""
        steps, link, length, ends = self.steps, self.link, self.length, self.ends
        vocabulary = steps[0]
        spans: list[list[int]] = []
        found: set = set()
        state = run = 0
        for place, word in enumerate(words):
            if word not in vocabulary:
                state = run = 0
                continue
            while word not in steps[state]:
                state = link[state]
                run = length[state]
            state = steps[state][word]
            run += 1
            for size, names in ends[state]:
                if size <= run:
                    start = place + 1 - size
                    while spans and start <= spans[-1][1]:
                        start = min(start, spans.pop()[0])
                    spans.append([start, place + 1])
                    found |= names
        return spans, found


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", out: str = "found") -> DataFrame:
    """Add ``found`` (or ``out``): a document's word count, marked word spans and item ids.

    ``items`` has ``item_id`` and ``text``. Null texts have no words. An item
    without an id marks words but names nothing. Items beyond
    :data:`BLOCK_BYTES` of text are handled in blocks, one pass over the
    documents each, with the result of earlier passes carried along.
    """
    spark = docs.sparkSession
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    docs = docs.withColumn(out, F.lit(None).cast(FOUND))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(
            ItemAutomaton([(r.item_id, split_words(r.text)) for r in part.toLocalIterator()], window)
        )

        @F.pandas_udf(FOUND)
        def scanned(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for value, spans, names in zip(texts, before["spans"], before["items"]):
                words = split_words(value)
                new, found = shared.value.scan(words)
                if spans is not None:
                    new = merged([*map(list, spans), *new])
                    found |= set(names)
                rows.append((len(words), new, sorted(found - {None})))
            return pd.DataFrame(rows, columns=FOUND.names)

        docs = docs.withColumn(out, scanned(F.col(text), F.col(out)))
        if block < blocks - 1:
            docs = checkpointed(docs)
    return docs


def n_marked(found: str = "found") -> Column:
    """The number of marked words that ``found`` holds."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping or touching spans joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def without_spans(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans`` (word numbers) and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_items(
    docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """``docs`` with marked spans cut out of ``text``.

    A document whose marked words make up more than ``max_coverage`` of it is
    dropped. Documents without marked words stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        rows = [None if s is None else without_spans(t, s) for t, s in zip(texts, spans)]
        return pd.Series(rows, dtype=object)

    found = find_items(docs, items, window, out="_found").withColumn("_hit", n_marked("_found"))
    found = found.where(F.col("_hit") <= max_coverage * F.col("_found.n_words"))
    marked = F.col("_hit") > 0
    mended = F.coalesce(cut(F.when(marked, F.col("text")), F.when(marked, F.col("_found.spans"))), "text")
    found = found.withColumn("text", mended)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(marked, length).otherwise(F.col("n_chars")))
    return found.select(docs.columns)
