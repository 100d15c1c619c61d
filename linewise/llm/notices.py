"""Search for licence and copyright notices, exact and slightly changed.

Texts are reduced to lower-case words with single spaces. A notice that may
hold ``k`` edits is cut into ``k + 1`` parts: at least one of them must stand
unchanged in any text within ``k`` edits (the pigeonhole principle). All parts
are searched at once, and around each find the ``regex`` library's
bounded-error matching decides whether the notice is there.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.words import split_words

# Short phrases that are looked up as they stand, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening words of common notices, and their labels. One letter in LETTERS_PER_EDIT may differ.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under the gnu general public license": "gnu-gpl",
    "licensed under the gnu affero general public license": "gnu-agpl",
    "licensed under the eclipse public license": "epl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "under the terms of the gnu lesser general public license": "gnu-lgpl",
    "licensed under a creative commons attribution": "creative-commons",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "no part of this publication may be reproduced": "no-reproduction",
}
LETTERS_PER_EDIT = 12

# Words that tell a notice from similar ones. They must stand in it unchanged.
DISTINCT = {
    "apache-2.0": "version 2 0", "cc-by-nc": "by nc", "cc-by-sa": "by sa", "gnu-agpl": "affero", "epl": "eclipse",
}

FOUND = (
    "struct<n_words: long, places: array<long>, phrases: array<string>, "
    "notices: array<struct<label: string, first_word: long, last_word: long, edits: int>>, score: double>"
)


class NoticeFinder:
    """All phrases and notices compiled for search in reduced texts."""

    def __init__(self):
        self.seeds = ahocorasick.Automaton()
        seeds: dict[str, list] = {f" {phrase} ": [(label, None, 0)] for phrase, label in PHRASES.items()}
        self.patterns = {}
        for notice, label in NOTICES.items():
            edits = len(notice) // LETTERS_PER_EDIT
            cuts = np.linspace(0, len(notice), edits + 2).astype(int).tolist()
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[start:end], []).append((label, notice, start))
            self.patterns[notice] = edits, regex.compile(rf"(?b)(?:{notice}){{e<={edits}}}")
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()

    def find(self, text: str | None) -> tuple:
        """What :data:`FOUND` lists for one text."""
        words = [w.decode() for w in split_words(text)]
        reduced = f" {' '.join(words)} "
        places, phrases, notices = [], set(), {}
        for end, (size, uses) in self.seeds.iter(reduced):
            start = end + 1 - size
            for label, notice, offset in uses:
                if notice is None:
                    places.append(start)
                    phrases.add(label)
                    continue
                edits, pattern = self.patterns[notice]
                from_char = max(0, start - offset - edits)
                match = pattern.search(reduced, from_char, start - offset + len(notice) + edits)
                distinct = DISTINCT.get(label)
                if match and (not distinct or f" {distinct} " in f" {match[0].strip()} "):
                    wrong = sum(match.fuzzy_counts)
                    key = label, match.start()
                    new = wrong, match.end(), len(notice)
                    notices[key] = min(notices.get(key, new), new)
        if not places and not notices:
            return len(words), [], [], [], 0.0
        spaces = np.flatnonzero(np.frombuffer(reduced.encode("utf-32-le"), "<u4") == 32)
        word_at = lambda char: int(np.searchsorted(spaces, char, "right")) - 1
        score = max([bool(places), *(1 - wrong / size for wrong, _, size in notices.values())])
        spans = [
            (label, word_at(start + (reduced[start] == " ")), word_at(end - 1 - (reduced[end - 1] == " ")), wrong)
            for (label, start), (wrong, end, _) in sorted(notices.items(), key=lambda n: n[0][::-1])
        ]
        return len(words), [word_at(p) for p in places], sorted(phrases), spans, float(score)


@lru_cache(maxsize=1)
def finder() -> NoticeFinder:
    return NoticeFinder()


def find_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: the text's word count, the places (word numbers) and labels of
    exact phrases, the notices with their word spans and edits, and a score from
    0 (nothing found) to 1 (found unchanged). A null text has no words.
    """

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [finder().find(text) for text in texts]
        return pd.DataFrame(rows, columns=["n_words", "places", "phrases", "notices", "score"])

    return docs.withColumn("found", found(text))
