"""Near copies among texts: a similarity join on word shingles by chosen paths.

Texts of the same words are folded into one. Each text's shingle set is
reduced to a sketch: the first shingle hash at or after each of 64 points on a
ring. Two texts agree at a point with a probability equal to the Jaccard
similarity of their sets.

Every run splits the texts by their shingles at two points, so few texts meet
that only share a common line. Buckets that are still large are split again by
shingles at further points that the bucket's path chooses, so texts that only
share a common passage part. A large bucket
of near copies is not split but linked to one of them. Small buckets are
compared by brute force. Runs are repeated until the chance to miss a pair
is below ``1 - recall``. The texts linked so far are then compared exactly, on
their whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.components import components
from linewise.llm.words import mixed, shingle_set, word_hashes
from linewise.session import checkpointed, fresh_dir

POINTS = 64
RING = (np.arange(POINTS, dtype=np.uint64) << np.uint64(58)) + np.uint64(1 << 57)

BUCKET = 1024  # sketches that are compared by brute force at once
ROWS = 64  # of them compared with all others in one step, to need little memory
WHOLE = 8  # times as large, a bucket is still compared by pairs of its parts and not split
TILE = 512  # the same for whole shingle sets
TILE_BYTES = 1 << 25  # and their size on average
SPLITS = 3  # times that a large bucket is split before its texts are dealt into pairs of tiles
BRANCHES = 2  # points chosen at each split
ALIKE = 0.75  # share of a large bucket's texts that must be like its leader to take it for one group


def text_key(text: str | None) -> int:
    """A hash of the words of a text in order, or of its characters if it has no words."""
    parts = word_hashes(text)
    if not len(parts):
        parts = np.frombuffer((text or "").encode("utf-32-le"), "<u4").astype(np.uint64)
    placed = mixed(parts + mixed(np.arange(1, len(parts) + 1, dtype=np.uint64)))
    return int(mixed(placed.sum(keepdims=True)).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """The first of the sorted ``shingles`` at or after each point of the ring, 4 bytes of each."""
    return shingles[np.searchsorted(shingles, RING) % len(shingles)].astype("<u4").tobytes()


def n_runs(similarity: float, recall: float) -> int:
    """Runs until a pair of just this similarity meets with probability ``recall``.

    All runs use the same sketches, and those of short texts may agree at a
    tenth fewer of the points than their sets do.
    """
    agreement, met = similarity - 0.1, 1.0
    for _ in range(SPLITS):
        met = 1 - (1 - agreement * met) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**2 * met))


def grouped(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it hangs together with."""
    group = np.arange(len(similar))
    for row in similar:
        met = np.unique(group[row])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return group


def shingle_at(point: Column) -> Column:
    return F.substring(F.col("sketch"), point * 4 + 1, F.lit(4))


def least_agreement(similarity: float, points: np.ndarray | int, deviations: float = 4.5) -> np.ndarray | float:
    """The share of ``points`` where similar texts agree at least, so many standard deviations below the mean.

    All runs use the same sketches, so a pair below this is lost for good. The
    lower tail is longer than a normal distribution's: three deviations would
    lose up to 4 in 1,000 pairs, 4.5 lose less than 1 in 10,000.
    """
    return similarity - deviations * np.sqrt(similarity * (1 - similarity) / points)


def similar_sketches(signs: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which sketches (rows of ``signs``) of sets of these ``sizes`` may belong to similar sets, as a matrix."""
    similar = np.empty((len(signs), len(signs)), bool)
    for at in range(0, len(signs), ROWS):
        own = slice(at, at + ROWS)
        agree = np.array([(signs == row).mean(1) for row in signs[own]])
        # A small set has few independent points.
        smaller, larger = np.minimum(sizes[own, None], sizes), np.maximum(sizes[own, None], sizes)
        similar[own] = (agree >= least_agreement(similarity, np.minimum(smaller, POINTS))) & (smaller >= similarity * larger - 1e-6)
    return similar


def with_leaders(rows: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Add ``share`` to the rows of large buckets: how many of a bucket's texts are like its ``leader``."""

    @F.pandas_udf("double")
    def like(own: pd.Series, leading: pd.Series) -> pd.Series:
        own, leading = (np.frombuffer(b"".join(c), "<u4").reshape(-1, POINTS) for c in (own, leading))
        # This only chooses between linking and splitting a bucket, so a closer bound loses no pair.
        return pd.Series(((own == leading).mean(1) >= least_agreement(similarity, POINTS, 3)).astype(float))

    signed = rows.join(texts.select("key", "sketch"), "key")
    leaders = signed.where("key = leader").select("path", F.col("sketch").alias("leading"))
    alike = signed.join(leaders, "path").groupBy("path").agg(F.avg(like("sketch", "leading")).alias("share"))
    return signed.join(alike, "path")


def buckets(texts: DataFrame, runs: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """``path`` and ``key``: which texts to compare, in groups of up to about two :data:`BUCKET`; and edges ``a``, ``b``.

    Splitting cannot part a large group of near copies. So where most texts of
    a large bucket are like one of them, edges hang the whole bucket on that
    one, and no text of it is split or compared further. That can only add
    candidates.
    """
    step = lambda path, k: F.pmod(F.xxhash64(path, F.lit(k)), F.lit(POINTS)).cast("int")
    down = lambda path, k: F.xxhash64(path, F.lit(k), shingle_at(step(path, k)))
    points = [np.random.default_rng(r).choice(POINTS, 2, replace=False).tolist() for r in range(runs)]
    starts = [F.xxhash64(F.lit(r), *[shingle_at(F.lit(p)) for p in pair]) for r, pair in enumerate(points)]
    rows = texts.select("key", F.explode(F.array(*starts)).alias("path"))
    compared, edges = [], []
    for level in range(SPLITS + 1):
        # The smallest key after mixing with the path, so every bucket of a group gets another leader.
        mix = F.xxhash64("path")
        sizes = rows.groupBy("path").agg(F.count("*").alias("n"), F.min(F.col("key").bitwiseXOR(mix)).alias("least"))
        sizes = sizes.where("n > 1").select("path", "n", F.col("least").bitwiseXOR(mix).alias("leader"))
        rows = checkpointed(rows.join(sizes, "path"))
        compared.append(tiled(rows.where(F.col("n") <= WHOLE * BUCKET), "path", F.col("n") / BUCKET).select("path", "key"))
        rows = rows.where(F.col("n") > WHOLE * BUCKET)
        if rows.isEmpty():
            break
        rows = checkpointed(with_leaders(rows, texts, similarity))
        edges.append(rows.where(F.col("share") >= ALIKE).select(F.col("key").alias("a"), F.col("leader").alias("b")))
        rows = rows.where(F.col("share") < ALIKE)
        if level < SPLITS:
            paths = F.explode(F.array(*[down(F.col("path"), k) for k in range(BRANCHES)]))
            rows = rows.select("key", paths.alias("path")).distinct()
        else:
            compared.append(tiled(rows, "path", F.col("n") / BUCKET).select("path", "key"))
    none = texts.select(F.col("key").alias("a"), F.col("key").alias("b")).limit(0)
    return reduce(DataFrame.unionByName, compared), reduce(DataFrame.unionByName, edges, none)


def tiled(rows: DataFrame, group: str, tiles: Column) -> DataFrame:
    """Deal each group into so many ``tiles``, and repeat each row for every tile that its own meets.

    ``group`` then tells pairs of tiles apart, ``tile`` is the row's own and
    ``across`` whether two different tiles meet.
    """
    tiles = F.ceil(tiles).cast("int")
    own = rows.withColumn("tile", F.pmod(F.xxhash64("key"), tiles).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    pair = F.xxhash64(group, F.least("tile", "other"), F.greatest("tile", "other"))
    return met.withColumn(group, pair).withColumn("across", F.col("tile") != F.col("other")).drop("other")


def candidate_links(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Edges ``a``, ``b`` that connect all texts whose sketches may belong to similar sets."""

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def linked(keys: pd.Series, sizes: pd.Series, sketches: pd.Series) -> pd.Series:
        out = []
        for key, size, own in zip(keys, sizes, sketches):
            signs = np.frombuffer(b"".join(own), "<u4").reshape(-1, POINTS)
            similar = similar_sketches(signs, size, similarity)
            first = key[grouped(similar)]
            out.append([(a, b) for a, b in zip(key.tolist(), first.tolist()) if a != b])
        return pd.Series(out)

    compared, known = buckets(texts, n_runs(similarity, recall), similarity)
    members = compared.join(texts, "key")
    lists = [F.collect_list(c).alias(c) for c in ("key", "size", "sketch")]
    edges = members.groupBy("path").agg(*lists).select(F.explode(linked("key", "size", "sketch")).alias("e"))
    return edges.select("e.*").unionByName(known).distinct()


def exact_links(sets: DataFrame, similarity: float) -> DataFrame:
    """``key``, its ``n_links`` and a text ``first`` it hangs together with, from ``key``, ``component`` and ``shingles``.

    Rows come once for each tile of other texts that a text was compared with.
    """

    def compare(keys: np.ndarray, tiles: np.ndarray, across: bool, shingles: list[bytes]) -> Iterator[tuple]:
        sets = [np.frombuffer(s, "<u8") for s in shingles]
        sizes = np.array([len(s) for s in sets])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), sizes)
        shared = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(numbers, kind="stable")
        numbers, owners = numbers[order], owners[order]
        for start in range(0, int(numbers[-1]) + 1, 4096):
            part = slice(*np.searchsorted(numbers, [start, start + 4096]))
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[owners[part], numbers[part] - start] = 1
            shared += holds @ holds.T
        similar = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
        if across:
            similar &= tiles[:, None] != tiles
        np.fill_diagonal(similar, False)
        links = similar.sum(1)
        first = keys[grouped(similar | np.eye(len(keys), dtype=bool))]
        return zip(keys.tolist(), links.tolist(), first.tolist())

    @F.pandas_udf("array<struct<key: long, n_links: long, first: long>>")
    def compared(keys: pd.Series, tiles: pd.Series, across: pd.Series, shingles: pd.Series) -> pd.Series:
        return pd.Series([list(compare(k, t, a, s)) for k, t, a, s in zip(keys, tiles, across, shingles)])

    tiles = F.greatest(F.count("*") / TILE, F.sum(F.length("shingles")) / TILE_BYTES)
    sizes = sets.groupBy("component").agg(tiles.alias("tiles"))
    lists = [F.collect_list(c).alias(c) for c in ("key", "tile", "shingles")]
    groups = tiled(sets.join(sizes, "component"), "component", F.col("tiles")).groupBy("component", "across").agg(*lists)
    return groups.select(F.explode(compared("key", "tile", "across", "shingles")).alias("l")).select("l.*")


def similarity_classes(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row for each document: ``doc_id``, ``class_id``, ``n_links``, ``n_copies``.

    Two texts are linked if the sets of their five-word shingles have a Jaccard
    similarity of at least ``similarity``. A class holds all texts connected by
    links; ``class_id`` is its smallest ``doc_id``. ``n_links`` counts the other
    texts a text is linked to, and ``n_copies`` the documents with just its
    words. Texts without words are only copies of the same text; null counts as
    empty. Repeated rows of ``docs`` give repeated rows.
    """
    spark = docs.sparkSession

    @F.pandas_udf("struct<key: long, size: long, sketch: binary>")
    def signed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text)
            rows.append((text_key(text), len(shingles), sketch(shingles) if len(shingles) else b""))
        return pd.DataFrame(rows, columns=["key", "size", "sketch"])

    @F.pandas_udf("binary")
    def shingled(texts: pd.Series, keys: pd.Series) -> pd.Series:
        """The sets of the texts that ``keys`` belong to. Other texts may stand under the same ``doc_id``."""
        return pd.Series([shingle_set(t).astype("<u8").tobytes() if text_key(t) == k else None for t, k in zip(texts, keys)], dtype=object)

    folder = fresh_dir(spark, "sketches")
    docs.select("doc_id", signed("text").alias("s")).select("doc_id", "s.*").write.parquet(folder)
    sketches = spark.read.parquet(folder)
    texts = sketches.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch")
    )
    texts = checkpointed(texts)

    candidates = components(candidate_links(texts.where("size > 0").select("key", "size", "sketch"), similarity, recall))
    candidates = candidates.withColumnRenamed("node", "key").join(texts.select("key", F.col("first_id").alias("doc_id")), "key")
    sets = docs.select("doc_id", "text").join(candidates, "doc_id").select("key", "component", shingled("text", "key").alias("shingles"))
    sets = checkpointed(sets.where("shingles IS NOT NULL").dropDuplicates(["key"]))
    links = checkpointed(exact_links(sets, similarity))

    classes = components(links.select(F.col("key").alias("a"), F.col("first").alias("b")))
    counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    found = texts.select("key", "first_id", "n_copies").join(counts, "key", "left")
    found = found.join(classes.withColumnRenamed("node", "key"), "key", "left")
    first = found.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = found.join(first, "component", "left").select(
        "key", F.coalesce("class_id", "first_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"
    )
    return sketches.select("doc_id", "key").join(found, "key").drop("key")
