"""Phrases whose words stand together more often than chance, mined shard by shard.

Documents are dealt into a few shards (the partition algorithm of Savasere,
Omiecinski and Navathe, 1995). A phrase that is frequent in the whole corpus has
its share of the support in one shard at least. So every shard is mined
completely at that lower support, longer phrases only where all their words and
word pairs are frequent in the shard. The union of what the shards found is then
counted over all documents, exactly and by its text.

A shard is as large as the corpus makes it: Spark counts all shards at once,
grouped by shard and phrase. What is frequent in a shard goes to the next scan as
a bitmap of fixed size. Should it fill up, more phrases are counted, none is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.words import hashed_runs, hashed_sequences, mixed
from linewise.session import fresh_dir

SHARDS = 4
BITS = 27  # a bitmap has 2 ** BITS bits, 16 MB
SHIFT = 2654435761  # moves the bits of each shard
CHUNK = 2_000_000  # characters of text handled at once, or one text
LONGEST = 5  # words of a phrase

# A space for what separates words, a line feed for what separates pieces, lower case for A-Z.
_PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
TO_PIECES = bytes(
    b + 32 if 65 <= b <= 90 else 32 if b in (9, 32) else 10 if b in _PIECE_ENDS else b for b in range(256)
)


class Chunk:
    """The words of some texts end to end: hashes, pieces, languages and shards."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        parts = [(text or "").encode().translate(TO_PIECES) for text in texts]
        self.data = b"\n".join(parts)
        data = np.frombuffer(self.data, np.uint8)
        ends_piece = data == 10
        self.starts, self.ends, self.words = hashed_runs(data, ~(ends_piece | (data == 32)))
        self.pieces = np.cumsum(ends_piece)[self.starts] if len(data) else self.starts
        sizes = np.array([len(p) + 1 for p in parts], np.int64)
        self.texts = np.searchsorted(np.cumsum(sizes), self.starts, "right")
        self.langs = langs
        names = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        self.seeds = np.array([names[lang] for lang in langs], np.uint64)[self.texts]
        self.shards = np.array([zlib.crc32(p) % SHARDS for p in parts], np.int64)[self.texts]

    def codes(self, width: int) -> np.ndarray:
        """A hash of every phrase of ``width`` words and its language."""
        return hashed_sequences(self.words, width, self.seeds)

    def whole(self, width: int) -> np.ndarray:
        """Whether the ``width`` words from each place on stand in one piece."""
        n = max(len(self.words) - width + 1, 0)
        return self.pieces[:n] == self.pieces[width - 1 : n + width - 1]

    def phrase(self, place: int, width: int) -> str:
        return b" ".join(self.data[self.starts[place] : self.ends[place + width - 1]].split()).decode()


def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[Chunk]:
    for frame in frames:
        texts, langs, size = [], [], 0
        for text, lang in zip(frame["text"], frame["lang"]):
            texts.append(text)
            langs.append(lang)
            size += len(text or "")
            if size >= CHUNK:
                yield Chunk(texts, langs)
                texts, langs, size = [], [], 0
        yield Chunk(texts, langs)


def held(bitmap: np.ndarray, codes: np.ndarray, shards: np.ndarray | int = 0) -> np.ndarray:
    """Which ``codes`` of ``shards`` a bitmap of :func:`bitmap_of` holds; a few that it should not."""
    bits = ((codes >> np.uint64(64 - BITS)).astype(np.int64) + shards * SHIFT) % (1 << BITS)
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def bitmap_of(rows: DataFrame, by_shard: bool) -> np.ndarray:
    """A bitmap of the column ``code``, apart for each ``shard`` or for all together."""
    moved = F.col("shard") * F.lit(SHIFT) if by_shard else F.lit(0)
    bit = (F.shiftrightunsigned("code", 64 - BITS) + moved) % (1 << BITS) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros(1 << (BITS - 3), np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[(part - 1) * 4096 :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def locally_frequent(docs: DataFrame, widths: range, least: int, inner: np.ndarray | None) -> DataFrame:
    """``shard`` and ``code`` of the phrases of these ``widths`` that stand ``least`` times in a shard.

    ``inner`` holds the frequent phrases that make up the candidates: single
    words for pairs, and pairs for all longer ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(inner)
    part = max(widths.start - 1, 1) if widths.start < 3 else 2

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks(frames):
            parts = None if shared.value is None else held(shared.value, chunk.codes(part), chunk.shards[: max(len(chunk.words) - part + 1, 0)])
            for width in widths:
                codes, counted = chunk.codes(width), chunk.whole(width)
                if parts is not None:
                    for k in range(width - part + 1):
                        counted &= parts[k : k + len(codes)]
                places = np.flatnonzero(counted)
                shards = chunk.shards[places]
                keys = mixed(codes[places] + shards.astype(np.uint64))
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                yield pd.DataFrame({"shard": shards[first], "code": codes[places[first]].view(np.int64), "n": n})

    counts = docs.mapInPandas(count, "shard byte, code long, n long").groupBy("shard", "code").agg(F.sum("n").alias("n"))
    return written(counts.where(F.col("n") >= least).select("shard", "code"), "frequent-in-shards")


def written(rows: DataFrame, name: str) -> DataFrame:
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def counted_rows(langs: list[str], phrases: list[str | None], n: np.ndarray) -> pd.DataFrame:
    """Rows with plain Python strings; pandas' own string type may come in several Arrow chunks, which Spark refuses."""
    text = lambda values: pd.Series(values, dtype=object)
    return pd.DataFrame({"lang": text(langs), "phrase": text(phrases), "n": n})


def phrase_counts(docs: DataFrame, support: int) -> DataFrame:
    """``lang``, ``phrase`` and its exact count ``n``, for all words and phrases that stand ``support`` times.

    Some less frequent ones are there too. The row without a phrase counts all words of a language.
    """
    least = -(-support // SHARDS)
    words = locally_frequent(docs, range(1, 2), least, None)
    pairs = locally_frequent(docs, range(2, 3), least, bitmap_of(words, True))
    longer = locally_frequent(docs, range(3, LONGEST + 1), least, bitmap_of(pairs, True))
    union = words.unionByName(pairs).unionByName(longer)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(union, False))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks(frames):
            n_words = np.bincount(chunk.texts, minlength=len(chunk.langs))
            yield counted_rows(chunk.langs, [None] * len(n_words), n_words)
            for width in range(1, LONGEST + 1):
                codes = chunk.codes(width)
                places = np.flatnonzero(chunk.whole(width) & held(shared.value, codes))
                _, first, n = np.unique(codes[places], return_index=True, return_counts=True)
                first = places[first]
                langs = [chunk.langs[k] for k in chunk.texts[first]]
                yield counted_rows(langs, [chunk.phrase(p, width) for p in first], n)

    counts = docs.mapInPandas(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return written(counts, "phrase-counts")


def collocations(docs: DataFrame, support: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words in each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``text`` and ``lang``; null texts are empty, and a null language is
    ``und``. Phrases do not cross punctuation or line ends, and ``A-Z`` count as
    ``a-z``. A phrase stands ``a`` times, at least ``support``. Cut in two, its
    parts stand ``l`` and ``r`` times among ``n`` words; ``score`` is a thousand times
    ``a * n / (l * r)``, rounded down, at the cut where it is lowest. A phrase that
    only stands inside one longer phrase is left out. Ties in score go to the more
    frequent phrase, then to the first in byte order. Repeated rows count each time,
    and other columns are ignored.
    """
    counts = phrase_counts(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")), support)
    totals = counts.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    known = counts.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    found = written(
        known.where(F.contains("phrase", F.lit(" ")) & (F.col("n") >= support)).select("lang", "phrase", words.alias("words"), F.col("n").alias("a")),
        "frequent-phrases",
    )

    size = F.size("words")
    joined = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    # 38 digits hold the products of four counts exactly where 64 bits would not.
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * total) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")
    scored = cuts.join(totals, "lang").groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "cut.*")

    inner = found.where(size > 2).withColumn("width", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), size - F.col("width") + 1)))
    inner = inner.groupBy("lang", joined(F.col("first"), F.col("width")).alias("phrase")).agg(F.max("a").alias("inside"))
    own = scored.join(inner, ["lang", "phrase"], "left").where("inside IS NULL OR inside < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = own.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
