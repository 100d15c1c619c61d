"""Toxicity scores from a weighted lexicon.

The lexicon holds word beginnings and whole words. Their weights are learned
from labelled documents; a few insults are listed from the start. Texts are
folded first: look-alike letters of other scripts become Latin, and digits or
signs between letters become the letters they stand for. One Aho-Corasick
automaton finds all entries in a text. Matches inside an exception phrase do
not count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.samples import labelled_sample

# Insults known without any labelled document, and their weight (a log-odds) then.
INSULTS = ["idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting", "bastard", "imbecile"]
INSULT_WEIGHT = 4.0

# Harmless phrases that hold a word of the kind that lexicons list.
EXCEPTIONS = ["trash can", "trash bin", "clown fish", "pond scum", "sore loser", "idiot proof", "stupid question"]

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans("авеіјкмнорѕстухԁԛԝαεικνορτυχ", "abeijkmhopsctyxdqwaeiknoptux")
# Signs written for letters inside a word.
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

SIGN = re.compile(r"[013457@$!](?=[^\W\d_])")
OTHER_SCRIPT = re.compile(r"[Ͱ-ԯ]")
WORD = re.compile(r"[^\W\d_]+")

SHORTEST, LONGEST = 3, 10  # letters of a word beginning
LEAST_WEIGHT = 1.8
LEAST_DOCUMENTS = 3


def folded(text: str | None) -> str:
    """The words of ``text``, folded, each with a space before and after it."""
    text = (text or "").lower()
    if OTHER_SCRIPT.search(text):
        text = text.translate(LOOKALIKES)
    text = SIGN.sub(lambda m: SIGNS[m[0]] if text[m.start() - 1 : m.start()].isalpha() else m[0], text)
    return f" {' '.join(WORD.findall(text))} "


def entries_of(word: str) -> list[str]:
    """What may stand for ``word`` in the lexicon: its beginnings, and itself with a space after it."""
    return [*(word[:k] for k in range(SHORTEST, min(len(word), LONGEST) + 1)), f"{word} "]


def learned_weights(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Entries more frequent in toxic texts, with the log of how much more frequent.

    Of entries that stand for nearly the same words, the longest is kept. Of
    those that say no more than a shorter entry, the shorter one is kept.
    """
    counts = [Counter(), Counter()]
    documents: Counter = Counter()
    for text in (t for t, bad in zip(texts, toxic) if bad):
        found = Counter(e for word in text.split() for e in entries_of(word))
        counts[1].update(found)
        documents.update(found.keys())
    known = {e for e, n in documents.items() if n >= LEAST_DOCUMENTS}
    totals = [1, 1]
    for text, bad in zip(texts, toxic):
        words = text.split()
        totals[int(bad)] += len(words)
        if not bad:
            counts[0].update(e for word in words for e in entries_of(word) if e in known)
    rate = lambda e, k: (counts[k][e] + 0.5) / totals[k]
    weights = {e: math.log(rate(e, 1) / rate(e, 0)) for e in known}
    weights = {e: w for e, w in weights.items() if w >= LEAST_WEIGHT}
    shorter = lambda e: [e[:k] for k in range(SHORTEST, len(e)) if e[:k] in weights]
    same = {s for e in weights for s in shorter(e) if counts[1][e] >= 0.9 * counts[1][s]}
    kept = {e: w for e, w in weights.items() if e not in same}
    return {e: w for e, w in kept.items() if all(kept.get(s, 0) < w - 0.3 for s in shorter(e))}


class Lexicon:
    """Weighted entries compiled for search, and the curve from matches to a score."""

    def __init__(self, weights: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in weights.items():
            self.automaton.add_word(f" {entry}", (len(entry), weight))
        for phrase in EXCEPTIONS:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        self.automaton.make_automaton()
        # Score of no match about 0.02, of one strong match in 50 words about 0.9.
        self.curve = np.array([1.5, 1.5, 0.0, -4.0])

    def matches(self, text: str) -> tuple[float, int]:
        """Summed weight of the words of a folded text that match, and its number of words."""
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (size, weight) in self.automaton.iter(text):
            if weight is None:
                excused.append((end - size, end))
            else:
                best[end - size] = max(best.get(end - size, 0.0), weight)
        total = sum(w for at, w in best.items() if not any(s <= at < e for s, e in excused))
        return total, max(0, text.count(" ") - 1)

    def features(self, texts: Iterable[str]) -> np.ndarray:
        weight, words = np.array([self.matches(t) for t in texts], float).reshape(-1, 2).T
        density = 20 * weight / np.maximum(words, 20)
        return np.column_stack([density, np.log1p(weight), np.log1p(words) / 10, np.ones(len(words))])

    def fit(self, texts: list[str], toxic: np.ndarray) -> None:
        """Fit the curve by logistic regression, with Newton's method and a small ridge."""
        x, curve = self.features(texts), np.zeros(4)
        for _ in range(40):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            slope = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4)
            curve -= np.linalg.solve(slope, x.T @ (p - toxic) + 0.1 * curve)
        self.curve = curve

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        x = self.features(map(folded, texts))
        return 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))


def learn_lexicon(labelled: DataFrame, max_rows: int = 8000) -> Lexicon:
    """Learn from ``text`` and ``toxic`` (0 or 1) of about ``max_rows`` rows.

    A text with both labels counts as toxic. Without rows of both labels the
    listed insults stand alone.
    """
    rows = labelled_sample(labelled, "toxic", max_rows).collect()
    examples = {r.text: r.toxic for r in sorted(rows, key=lambda r: (r.toxic, r.text))}
    toxic = np.array(list(examples.values()))
    weights = {f"{word} ": INSULT_WEIGHT for word in INSULTS}
    if len(set(examples.values())) < 2:
        return Lexicon(weights)
    texts = [folded(t) for t in examples]
    lexicon = Lexicon(weights | learned_weights(texts, toxic))
    lexicon.fit(texts, toxic)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 (harmless) to 1 (toxic). A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return docs.withColumn("score", scored(text))
