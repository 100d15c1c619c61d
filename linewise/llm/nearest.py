"""Approximate nearest neighbours by multiprobe p-stable hashing.

Several tables each cut space into cells by a few random projections. A
neighbour of a query falls into the query's cell or one close by. From the
query's place in its own cell follows how likely each cell near it holds a
neighbour; the cells of all tables are visited in that order until the chance
of a miss is small. The vectors found are ranked by their exact distance.

The cells suit neighbours at a typical distance. Queries whose neighbours lie
further away are compared with all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import checkpointed

TABLES = 24
PROJECTIONS = 8
CELL = 2.3  # width of a cell, in typical distances of neighbours
FURTHEST = 4  # projections in which a visited cell may lie beside the query's own
QUERY_BLOCK = 2048

STEPS = np.array([s for s in product((-1, 0, 1), repeat=PROJECTIONS) if sum(map(abs, s)) <= FURTHEST])


class Tables:
    """The hash functions for vectors of one length, with cells for neighbours at ``distance``."""

    def __init__(self, length: int, distance: float):
        rng = np.random.default_rng(length)
        self.distance = distance
        self.width = CELL * distance
        self.lines = rng.standard_normal((length, TABLES * PROJECTIONS))
        self.shifts = rng.random(TABLES * PROJECTIONS)
        self.factors = rng.integers(1, 1 << 62, PROJECTIONS) | 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates in cells: by vector, table and projection."""
        return (vectors @ self.lines / self.width + self.shifts).reshape(len(vectors), TABLES, PROJECTIONS)

    def codes(self, cells: np.ndarray) -> np.ndarray:
        """One number for each cell, a sum that wraps around."""
        return (cells.astype(np.int64) * self.factors).sum(-1)

    def probes(self, vector: np.ndarray, recall: float) -> tuple[np.ndarray, np.ndarray]:
        """Tables and cell numbers to visit for a query, the most promising first."""
        places = self.places(vector[None])[0]
        inside = (places - np.floor(places)) * CELL
        edges = np.stack([-CELL - inside, -inside, CELL - inside, 2 * CELL - inside], -1)
        below = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))))(edges)
        chance = np.diff(below)  # of a neighbour in the cell before, the same and the next, by projection
        success = np.ones((TABLES, len(STEPS)))
        for k in range(PROJECTIONS):
            success *= chance[:, k][:, STEPS[:, k] + 1]
        order = np.argsort(-success, axis=None)
        tables, steps = np.unravel_index(order, success.shape)
        missed, by_table = 1.0, np.zeros(TABLES)
        for n, (table, step) in enumerate(zip(tables.tolist(), steps.tolist()), 1):
            before = 1 - by_table[table]
            by_table[table] += success[table, step]
            missed *= max(1 - by_table[table], 1e-12) / before
            if missed <= 1 - recall:
                break
        return tables[:n], self.codes(np.floor(places)[tables[:n]] + STEPS[steps[:n]])


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` without null, empty and zero vectors and those with parts that aren't finite."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def typical_distance(sample: np.ndarray, k: int) -> float:
    """The median distance from a vector to its ``k``-th neighbour in ``sample``."""
    squares = (sample**2).sum(1)
    some = sample[:200]
    distances = np.sqrt(np.maximum(squares[:200, None] + squares - 2 * some @ sample.T, 0))
    distances.sort(1)
    return float(np.median(distances[:, min(k, len(sample) - 1)])) or 1.0


def search(block: list[tuple], tables: Tables | None, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` nearest of ``vectors`` for each query: query, id, distance.

    Only those in the query's cells are looked at, or all if there are no ``tables``.
    """
    if tables:
        codes = tables.codes(np.floor(tables.places(vectors))).T
        orders = np.argsort(codes, axis=1)
        codes = np.take_along_axis(codes, orders, 1)
    squares = (vectors**2).sum(1)
    for query, vector, probes in block:
        found = np.full(len(ids), not tables)
        if tables:
            in_tables, cells = probes
            for table in np.unique(in_tables):
                own = cells[in_tables == table]
                for start, end in zip(np.searchsorted(codes[table], own), np.searchsorted(codes[table], own, "right")):
                    found[orders[table, start:end]] = True
        found &= ids != query
        # One product for all rows costs less than gathering the found ones.
        near = np.where(found, squares - 2 * (vectors @ vector), math.inf)
        last = np.partition(near, k - 1)[k - 1] if len(near) > k else math.inf
        best = np.flatnonzero(found & (near <= last + 1e-9 * (1 + abs(last) if last < math.inf else 1)))
        scores = np.sqrt(((vectors[best] - vector) ** 2).sum(1))
        nearest = sorted(set(zip(scores.tolist(), ids[best].tolist())))
        yield from ((query, vec_id, score) for score, vec_id in nearest[:k])


def searched(asked: DataFrame, rows: DataFrame, k: int, hashed: Callable[[int], Tables] | None, recall: float = 1.0) -> DataFrame:
    """The ``k`` nearest ``rows`` of each query: ``query_id``, ``vec_id``, ``score``, ``rank``.

    ``hashed`` gives the tables for a length of vectors; without it all rows are compared.
    """
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    parts = []
    for number in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).distinct().collect()
        tables = {n: hashed(n) if hashed else None for n in {len(r.vector) for r in own}}
        block: dict[int, list] = {n: [] for n in tables}
        for r in own:
            query = np.array(r.vector)
            by_hash = tables[len(query)]
            block[len(query)].append((r.vec_id, query, by_hash.probes(query, recall) if by_hash else None))
        shared = rows.sparkSession.sparkContext.broadcast((tables, block))

        def found(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            tables, block = shared.value
            for frame in frames:
                lengths = frame["vector"].map(len)
                for n in set(lengths) & set(tables):
                    part = frame[lengths == n]
                    matrix = np.stack(part["vector"].to_numpy())
                    best = search(block[n], tables[n], part["vec_id"].to_numpy(), matrix, k)
                    yield pd.DataFrame(best, columns=["query_id", "vec_id", "score"])

        parts.append(rows.mapInPandas(found, "query_id long, vec_id long, score double"))
    best = reduce(DataFrame.unionByName, parts)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.distinct().withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 10, recall: float = 0.9, sample_rows: int = 2000,
    vec_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query's own id is no neighbour of it. Ties go to the smaller id, repeated
    rows count once, and only vectors of the query's length are compared.
    Vectors that are null, zero or not finite take no part.

    The cells' width follows from a sample of ``sample_rows`` vectors; all
    vectors are hashed. A neighbour is found with probability ``recall`` up to
    the distance the cells were made for. Where fewer than ``k`` are found
    within it, the query is compared with all vectors. Queries are sent out in
    blocks of about :data:`QUERY_BLOCK`, each with one pass over the vectors,
    and each task returns its ``k`` best only, so many equal vectors gather
    nowhere.
    """
    rows, asked = usable(vectors, vec_id, vector), usable(queries, vec_id, vector)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).collect()
    by_length: dict[int, list] = {}
    for row in sample:
        by_length.setdefault(len(row.vector), []).append(row.vector)
    distances = {n: typical_distance(np.array(own), k) for n, own in by_length.items()}
    usual = float(np.median([*distances.values(), 1.0][: len(distances) or 1]))
    first = checkpointed(searched(asked, rows, k, lambda n: Tables(n, distances.get(n, usual)), recall))

    planned = F.lit(usual)
    for n, distance in distances.items():
        planned = F.when(F.size("vector") == n, distance).otherwise(planned)
    near = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n"), F.max("score").alias("furthest"))
    complete = (F.col("n") >= k) & (F.col("furthest") <= planned)
    rest = checkpointed(asked.join(near, "vec_id", "left").where(~F.coalesce(complete, F.lit(False))).select("vec_id", "vector"))
    kept = first.join(rest.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
    return kept.unionByName(searched(rest, rows, k, None)).select("query_id", "rank", "vec_id", "score")
