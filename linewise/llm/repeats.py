"""Removal of long passages that repeat anywhere in a corpus, found by recompression.

A text is compressed in rounds (Jeż, 2013): runs of one symbol become a symbol,
then pairs whose first one falls into one half of all symbols and whose second one
into the other half. A new symbol's name is a hash of what it stands for, so all
tasks give equal runs and pairs the same name, and equal passages get the same
symbols but for those near their ends. For each symbol the words are known that
decided about it. If they lie in a window of words and the symbol stands only once
in the corpus, the window does too. All other windows are verified: each gets a name
of its own, and those with a second place in the corpus are repeats.

Both questions, which symbols and which windows stand more than once, go to all
documents in the same way. Documents are dealt into slots. Each slot sends its
distinct names, packed, to the buckets they fall into, and gets one bit back for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.words import TO_SPACES, _FACTOR, hashed_runs, hashed_sequences, mixed

ROUNDS = 4
SLOT = 4_000_000  # characters of text, or one text
BUCKET = 16_000_000  # characters of text whose names fall into one bucket

QUESTION = "bucket long, slot long, names binary"
ANSWER = "slot long, bucket long, bits binary"


def symbols(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the merged symbols of ``words`` after all rounds, and the first and last word that decided about each.

    A word 0 parts texts. It joins no pair.
    """
    names, size = words, np.ones(len(words), np.int64)
    first = np.arange(len(words))
    last = first.copy()
    for number in range(ROUNDS):
        starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        ends = np.append(starts[1:], len(names)) - 1
        runs = ends - starts + 1
        # A run ends where its neighbours differ, so they decide too.
        first, last = first[np.maximum(starts - 1, 0)], last[np.minimum(ends + 1, len(names) - 1)]
        size = np.add.reduceat(size, starts)
        one = names[starts]
        names = np.where((runs > 1) & (one != 0), mixed(one * _FACTOR + runs.astype(np.uint64)), one)

        side = mixed(names + np.uint64(number)) & np.uint64(1)
        opens, closes = (side == 1) & (names != 0), (side == 0) & (names != 0)
        pairs = np.flatnonzero(opens[:-1] & closes[1:])
        paired = np.zeros(len(names), bool)
        paired[pairs] = paired[pairs + 1] = True
        from_first, to_last = first.copy(), last.copy()
        # What is left alone has a neighbour of the wrong kind.
        alone = np.flatnonzero(opens & ~paired)
        to_last[alone] = last[np.minimum(alone + 1, len(names) - 1)]
        alone = np.flatnonzero(closes & ~paired)
        from_first[alone] = first[np.maximum(alone - 1, 0)]
        to_last[pairs] = last[pairs + 1]
        joined = names.copy()
        joined[pairs] = mixed(names[pairs] * _FACTOR + mixed(names[pairs + 1]))
        size[pairs] += size[pairs + 1]
        kept = np.ones(len(names), bool)
        kept[pairs + 1] = False
        names, size, first, last = joined[kept], size[kept], from_first[kept], to_last[kept]
    merged = (size > 1) & (names != 0)
    return names[merged], first[merged], last[merged]


class Slot:
    """The words of some texts end to end, a 0 before, between and after them."""

    def __init__(self, texts: list[str | None], window: int):
        parts = [(text or "").encode() for text in texts]
        self.data = b" ".join(parts)
        data = np.frombuffer(self.data.translate(TO_SPACES), np.uint8)
        self.starts, self.ends, words = hashed_runs(data, data != 32)
        text_ends = np.cumsum([len(p) + 1 for p in parts])
        self.texts = np.searchsorted(text_ends, self.starts, "right")
        self.places = np.arange(len(words)) + self.texts + 1
        self.words = np.zeros(len(words) + len(parts) + 1, np.uint64)
        self.words[self.places] = words
        self.window = window
        names, first, last = symbols(self.words)
        inside = last - first < window
        self.first, self.last = first[inside], last[inside]
        self.names, self.symbol, self.copies = np.unique(names[inside], return_inverse=True, return_counts=True)

    def open_windows(self, shared: np.ndarray) -> np.ndarray:
        """Places of the windows that hold no symbol that stands only once; ``shared`` tells of each name if it stands elsewhere."""
        n = max(len(self.words) - self.window + 1, 0)
        lone = ~(shared | (self.copies > 1))[self.symbol]
        change = np.bincount(np.maximum(self.last[lone] - self.window + 1, 0), minlength=len(self.words) + 1)
        change -= np.bincount(self.first[lone] + 1, minlength=len(self.words) + 1)
        breaks = np.append(0, np.cumsum(self.words == 0))
        whole = breaks[self.window :] == breaks[:n] if n else np.empty(0, bool)
        return np.flatnonzero(whole & (np.cumsum(change)[:n] == 0))

    def windows(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct names of the windows at ``places``, which one each place has, and how often each stands here."""
        return np.unique(hashed_sequences(self.words, self.window)[places], return_inverse=True, return_counts=True)

    def kept(self, repeated: np.ndarray, n_texts: int) -> Iterator[tuple[int, int, str]]:
        """Words, removed words and what is left of each text without the windows at the places ``repeated``."""
        cover = np.bincount(repeated, minlength=len(self.words) + 1) - np.bincount(repeated + self.window, minlength=len(self.words) + 1)
        gone = np.cumsum(cover)[self.places] > 0
        borders = np.searchsorted(self.texts, np.arange(n_texts + 1))
        for begin, end in zip(borders[:-1], borders[1:]):
            left = begin + np.flatnonzero(~gone[begin:end])
            text = b" ".join([self.data[s:e] for s, e in zip(self.starts[left].tolist(), self.ends[left].tolist())])
            yield int(end - begin), int(end - begin - len(left)), text.decode()


def bucketed(names: np.ndarray, buckets: int) -> np.ndarray:
    """Where the part of each bucket begins in sorted ``names``, and the end."""
    numbers = (names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(numbers, np.arange(buckets + 1, dtype=np.uint64))


def question(slot: int, names: np.ndarray, buckets: int) -> pd.DataFrame:
    borders = bucketed(names, buckets)
    asked = np.flatnonzero(np.diff(borders))
    packed = [names[borders[b] : borders[b + 1]].astype("<u8").tobytes() for b in asked]
    return pd.DataFrame({"bucket": asked, "slot": slot, "names": packed})


def answer(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
    """For each slot one bit for each of its names: whether another slot has it too."""
    if key[0] < 0:  # what a slot sends to itself
        return asked.rename(columns={"names": "bits"})[["slot", "bucket", "bits"]]
    lists = [np.frombuffer(names, "<u8") for names in asked["names"]]
    names, slots = np.unique(np.concatenate(lists), return_counts=True)
    bits = [np.packbits(slots[np.searchsorted(names, own)] > 1).tobytes() for own in lists]
    return pd.DataFrame({"slot": asked["slot"], "bucket": key[0], "bits": bits})


def read_answer(names: np.ndarray, buckets: int, answers: pd.DataFrame) -> np.ndarray:
    borders = bucketed(names, buckets)
    shared = np.zeros(len(names), bool)
    for bucket, bits in zip(answers["bucket"], answers["bits"]):
        if bucket >= 0:
            begin, end = borders[bucket], borders[bucket + 1]
            shared[begin:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - begin)
    return shared


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its other words joined by spaces.

    Words are what white space separates, and stay as they are. A word goes if any
    ``window`` consecutive words around it stand at a second place too, in the same
    text or another one; overlapping places count. No copy is spared. Null texts
    have no words, repeated rows are copies of each other, and other columns are ignored.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    size = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    slots, buckets = size // SLOT + 1, size // BUCKET + 1
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    slot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots))
    dealt = docs.select(slot.alias("slot"), "doc_id", "text")

    def ask_symbols(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        return question(key[0], Slot(list(own["text"]), window).names, buckets)

    def ask_windows(key: tuple, own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        held = Slot(list(own["text"]), window)
        shared = read_answer(held.names, buckets, answers)
        asked = question(key[0], held.windows(held.open_windows(shared))[0], buckets)
        note = pd.DataFrame({"bucket": [-1 - key[0]], "slot": key[0], "names": [np.packbits(shared).tobytes()]})
        return pd.concat([asked, note])

    def remove(key: tuple, own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        held = Slot(list(own["text"]), window)
        note = answers.loc[answers["bucket"] < 0, "bits"].iloc[0]
        places = held.open_windows(np.unpackbits(np.frombuffer(note, np.uint8), count=len(held.names)).astype(bool))
        names, which, copies = held.windows(places)
        repeated = places[(read_answer(names, buckets, answers) | (copies > 1))[which]]
        rows = pd.DataFrame(held.kept(repeated, len(own)), columns=["n_words", "n_removed", "kept"], dtype=object)
        rows = rows.astype({"n_words": "int64", "n_removed": "int64"})
        rows.insert(0, "doc_id", own["doc_id"].to_numpy())
        return rows

    shared = dealt.groupBy("slot").applyInPandas(ask_symbols, QUESTION).groupBy("bucket").applyInPandas(answer, ANSWER)
    windows = dealt.groupBy("slot").cogroup(shared.groupBy("slot")).applyInPandas(ask_windows, QUESTION)
    repeats = windows.groupBy("bucket").applyInPandas(answer, ANSWER)
    result = f"doc_id {doc_id}, n_words long, n_removed long, kept string"
    return dealt.groupBy("slot").cogroup(repeats.groupBy("slot")).applyInPandas(remove, result)
