"""Groups of spelling variants: words that differ by one character, found in a trie kept as a table.

The trie of all words is an edge table: ``node`` (a prefix), ``letter`` and how
many words lie ``below``. A frontier of states (word, position, node, edits)
walks down all words at once, one level in each round, by a join with the edges
of that level. A state without an edit may follow another letter or skip one
letter of its word; a state with an edit must match. States that reach the end
of their word with one edit name its neighbours.

An edit lies in one half of a word, so the first half or the last half stays as
it is. Every word is therefore walked from its middle on, once forwards and once
backwards. No state branches near the root, where nodes have many children.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.words import _FACTOR, mixed
from linewise.session import checkpointed, fresh_dir

LONGEST = 48  # letters; longer words are compared by hashes of all they give with one letter left out
FORWARDS, BACKWARDS = ">", "<"


def written(rows: DataFrame, name: str) -> DataFrame:
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def edge_table(paths: DataFrame, first: int) -> DataFrame:
    """``depth``, ``node``, ``letter`` and ``below`` of all edges from depth ``first`` on."""
    steps = paths.where(F.length("path") > first).select("path", F.explode(F.sequence(F.lit(first), F.length("path") - 1)).alias("depth"))
    edges = steps.select(
        "depth", F.substring("path", F.lit(1), F.col("depth")).alias("node"), F.substring("path", F.col("depth") + 1, F.lit(1)).alias("letter")
    )
    return edges.groupBy("depth", "node", "letter").agg(F.count("*").alias("below"))


def walked(words: DataFrame, shortest: int) -> DataFrame:
    """Pairs ``word``, ``other`` of ``words`` that differ by one replaced letter or that ``word`` has more."""
    both = F.array(F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(BACKWARDS), F.reverse("word")))
    paths = written(words.select(F.explode(both).alias("path")), "trie-paths")
    # The path's first character is its direction.
    middle = F.floor((F.length("path") + 1) / 2).cast("int")
    first = shortest // 2 + 1
    edges = written(edge_table(paths, first), "trie-edges")
    starts = paths.withColumn("start", middle)
    last, deepest = paths.agg(F.max(F.length("path")), F.max(middle)).first()

    folders, states = [], None
    for at in range(first, last or 0):
        fresh = starts.where(F.col("start") == at).select("path", F.substring("path", 1, at).alias("node"), F.lit(0).alias("edits"))
        going = fresh if states is None else states.where(F.length("path") > at).select("path", "node", "edits").unionByName(fresh)
        letter = F.substring("path", at + 1, 1)
        # A state that skipped a letter stands one level higher than the others.
        level = edges.where(F.col("depth").isin(at - 1, at)).select("node", "letter", "below")
        same = F.col("letter") == letter
        # Below a node with a single word there is no other to be found without an edit.
        moved = going.join(level, "node").where(F.when(F.col("edits") == 1, same).otherwise(~same | (F.col("below") > 1)))
        moved = moved.select("path", F.concat("node", "letter").alias("node"), F.when(same, F.col("edits")).otherwise(1).alias("edits"))
        skipped = going.where("edits = 0").select("path", "node", F.lit(1).alias("edits"))
        folders.append(fresh_dir(words.sparkSession, "trie-frontier"))
        moved.unionByName(skipped).withColumn("at", F.lit(at + 1)).write.parquet(folders[-1])
        states = words.sparkSession.read.parquet(folders[-1])
        if at >= deepest and states.isEmpty():
            break
    if not folders:
        return words.select("word", F.col("word").alias("other")).limit(0)
    ended = words.sparkSession.read.parquet(*folders).where("edits = 1 AND length(path) = at")
    found = ended.select(spelt("path").alias("word"), spelt("node").alias("other"))
    # A frontier node may be a mere prefix of words.
    return found.join(words.select(F.col("word").alias("other")), "other", "left_semi").select("word", "other")


def spelt(path: str) -> Column:
    """The word of a path in either direction."""
    letters = F.substring(path, F.lit(2), F.length(path))
    return F.when(F.startswith(F.col(path), F.lit(BACKWARDS)), F.reverse(letters)).otherwise(letters)


def shortened(word: str) -> np.ndarray:
    """A hash of what ``word`` is without each of its letters, then that of the whole word."""
    codes = mixed(np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1))
    powers = np.cumprod(np.full(len(codes), _FACTOR))
    kept = np.concatenate(([0], np.cumsum(codes * powers))).astype(np.uint64)
    moved = np.concatenate(([0], np.cumsum(codes[1:] * powers[:-1]))).astype(np.uint64)  # each letter one place earlier
    return np.append(kept[:-1] + moved[-1] - moved, kept[-1])


def hashed(words: DataFrame) -> DataFrame:
    """What :func:`walked` returns, for very long words, whose trie would have too many levels."""

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for word in frame["word"]:
                codes = shortened(word).view(np.int64)
                yield pd.DataFrame({"word": word, "at": [*range(len(word)), -1], "code": codes})

    hashes = written(words.mapInPandas(keys, "word string, at long, code long"), "shortened-words")
    less = hashes.where("at >= 0")
    # Without one letter a word is another one, or what another one is without its letter at the same place.
    shorter = less.select("word", "code").distinct().join(hashes.where("at < 0").select(F.col("word").alias("other"), "code"), "code")
    replaced = less.join(less.withColumnRenamed("word", "other"), ["at", "code"]).where("word != other")
    met = shorter.select("word", "other").unionByName(replaced.select("word", "other")).distinct()
    return met.where(F.levenshtein("word", "other", 1) == 1)


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """All pairs ``word``, ``other`` of ``words``, in both orders, that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct values in ``word``, of at least ``shortest`` letters.
    """
    pairs = walked(words.where(F.length("word") <= LONGEST), shortest)
    long = checkpointed(words.where(F.length("word") >= LONGEST))
    if not long.isEmpty():
        pairs = pairs.unionByName(hashed(long))
    turned = pairs.select(F.col("other").alias("word"), F.col("word").alias("other"))
    return pairs.unionByName(turned).distinct()


def rooted(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends, in rounds that double the way."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        longer = checkpointed(roots.join(onward, "root", "left").select("word", "root", "onward"))
        roots = longer.select("word", F.coalesce("onward", "root").alias("root"))
        if longer.where("onward IS NOT NULL").isEmpty():
            return roots


def spelling_groups(words: DataFrame, shortest: int = 6, ratio: int = 5) -> DataFrame:
    """One row for each word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has the distinct ``word`` and its count ``n``. Null words and those
    of fewer than ``shortest`` letters are left out. Two words are near if they
    differ by one inserted, deleted or replaced letter. A word's ``form`` is its
    near word with the largest count (of equal ones the first in byte order) if
    that is at least ``ratio`` times its own, else null. ``root`` is where the
    forms lead in the end, the word itself if it has none. Other columns are ignored.
    """
    if shortest < 2:
        raise ValueError("words of one letter are near to all others")
    words = written(words.where(F.length("word") >= shortest).select("word", "n"), "words")
    near = near_words(words.select("word"), shortest)
    counted = near.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.n"))
    usual = F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))
    found = checkpointed(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.other")).alias("form"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        )
    )
    roots = rooted(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
