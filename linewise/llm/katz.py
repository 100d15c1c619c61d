"""Katz backoff language model over white-space tokens.

The counts of all tokens and of all pairs of tokens are kept in tables. The
model backs off to single tokens for pairs that never occurred. Counts are
discounted by the Good-Turing estimate, and each history's backoff weight is
set so that its probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.words import TO_TOKENS, word_hashes
from linewise.session import fresh_dir

END = np.array([1], np.int64)  # the token after the last word, and the history of the first
DISCOUNTED = 5  # counts up to this are discounted
TEXTS = 500  # handled at once


def discounts(n_with: dict[int, int]) -> np.ndarray:
    """Factors for counts 0 to :data:`DISCOUNTED` from how many types have each count.

    Katz's form of the Good-Turing estimate. Where a small corpus gives it no
    sensible value, half a count is taken off instead.
    """
    counts = np.arange(1, DISCOUNTED + 1)
    types = np.array([n_with.get(r, 0) for r in range(1, DISCOUNTED + 2)], float)
    with np.errstate(divide="ignore", invalid="ignore"):
        turing = (counts + 1) * types[1:] / types[:-1] / counts
        rest = (DISCOUNTED + 1) * types[-1] / types[0]
        factors = (turing - rest) / (1 - rest)
    sensible = np.isfinite(factors).all() and (factors > 0).all() and (factors < 1).all()
    return np.concatenate(([0.0], factors if sensible else (counts - 0.5) / counts))


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.where(n <= DISCOUNTED, factors[np.minimum(n, DISCOUNTED)], 1.0) * n


def tokens_of(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts end to end, each text closed by :data:`END`, and where each starts."""
    parts = [part for text in texts for part in (word_hashes(text, TO_TOKENS).view(np.int64), END)]
    lengths = np.array([len(p) for p in parts]).reshape(-1, 2).sum(1)
    return np.concatenate(parts), np.cumsum(lengths) - lengths


def places_in(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of ``values`` in the sorted array ``known``, -1 where they are missing."""
    if not len(known):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[places] == values, places, -1)


def pairs_in(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A number for each token and the one before it, -1 unless both are frequent.

    The texts are closed by END, so the token before a text's first is END too.
    """
    places = places_in(frequent, tokens)
    before = np.concatenate((places_in(frequent, END), places[:-1]))
    return np.where((places >= 0) & (before >= 0), before * len(frequent) + places, -1)


def counted_pairs(texts: DataFrame) -> DataFrame:
    """How often each token follows each other one: ``before``, ``token`` and ``n``, added up in each task first."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            tokens = tokens_of(frame["text"])[0]
            before = np.concatenate((END, tokens[:-1]))
            yield pd.DataFrame({"before": before, "token": tokens}).value_counts(sort=False).reset_index(name="n")

    pairs = texts.select("text").mapInPandas(count, "before long, token long, n long")
    return pairs.groupBy("before", "token").agg(F.sum("n").alias("n"))


def written(rows: DataFrame, name: str) -> DataFrame:
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def factors_of(counts: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """The discounts for a whole table of counts ``n``, and how many rows have each small count."""
    few = {r["n"]: r["count"] for r in counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}
    return discounts(few), few


def discounted_column(factors: np.ndarray) -> Column:
    factor = F.element_at(F.array(*map(F.lit, factors.tolist())), F.least("n", F.lit(DISCOUNTED)).cast("int") + 1)
    return F.when(F.col("n") > DISCOUNTED, F.col("n")).otherwise(factor * F.col("n"))


@dataclass
class Model:
    """``tokens`` and ``pairs`` are tables of all log10 probabilities; the arrays repeat those of the frequent ones."""

    tokens: DataFrame
    pairs: DataFrame
    total: int
    types: int
    unknown: float
    frequent: tuple[np.ndarray, ...]

    def arrays(self) -> tuple[np.ndarray, ...]:
        """Frequent tokens (sorted), their counts, probabilities and backoff weights; frequent pairs and their probabilities."""
        return self.frequent


def train(texts: DataFrame, share: float = 1e-6) -> Model:
    """Learn from the column ``text``; null texts count as empty.

    Tokens and pairs that are at least ``share`` of all tokens are also kept in
    arrays for every task. There are at most ``1 / share`` of each, whatever the
    size of the corpus. ``share`` does not change any probability.
    """
    pairs = written(counted_pairs(texts), "pair-counts")
    counts = written(pairs.groupBy("token").agg(F.sum("n").alias("n")), "token-counts")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    factors, few = factors_of(counts)
    lost = sum(count * (n - float(discounted(np.array(n), factors))) for n, count in few.items())
    # Where nothing is discounted, unseen tokens get one event more.
    whole = total if lost else total + 1
    unknown = (lost or 1) / whole

    single = counts.select("token", (discounted_column(factors) / whole).alias("single"))
    own = discounted_column(factors_of(pairs)[0])
    sums = pairs.withColumn("own", own).join(single, "token").groupBy(F.col("before").alias("token"))
    sums = sums.agg(F.sum("own").alias("seen"), F.sum("single").alias("covered"))
    # A history that is left no probability for other tokens gets half an event for them.
    events = F.greatest(F.col("n"), F.col("seen") + 0.5)
    backoff = (1 - F.col("seen") / events) / F.greatest(1 - F.col("covered"), F.lit(unknown))
    tokens = counts.join(single, "token").join(sums, "token").select(
        "token", "n", F.log10("single").alias("single"), F.log10(events).alias("events"), F.log10(backoff).alias("backoff")
    )
    tokens = written(tokens, "token-scores")
    histories = tokens.select(F.col("token").alias("before"), "events")
    pairs = written(pairs.join(histories, "before").select("before", "token", "n", (F.log10(own) - F.col("events")).alias("score")), "pair-scores")

    common = tokens.where(F.col("n") >= share * total).orderBy("token").toPandas()
    frequent = common["token"].to_numpy(np.int64)
    often = pairs.where(F.col("n") >= share * total).toPandas()
    numbers = places_in(frequent, often["before"].to_numpy(np.int64)) * len(frequent) + places_in(frequent, often["token"].to_numpy(np.int64))
    order = np.argsort(numbers)
    arrays = frequent, *(common[c].to_numpy() for c in ("n", "single", "backoff")), numbers[order], often["score"].to_numpy()[order]
    return Model(tokens, pairs, total, types, unknown, arrays)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to ``docs``, which has ``text``.

    ``score`` is the log10 probability of the text under the model, and
    ``base_score`` that of its tokens alone with half a count added to each.
    A token's probability is that of the pair with the token before it, or else
    the backoff weight of the token before times its own. Frequent tokens and
    pairs are scored where the text is; the others are looked up in the tables.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model.arrays())
    space = float(np.log10(model.total + 0.5 * (model.types + 1)))
    fields = ["n_tokens", "base_score", "score", "rare", "before", "token"]

    @F.pandas_udf("struct<n_tokens: long, base_score: double, score: double, rare: array<long>, before: array<long>, token: array<long>>")
    def started(texts: pd.Series) -> pd.DataFrame:
        frequent, counts, _, _, pairs, pair_scores = shared.value
        out = []
        for at in range(0, len(texts), TEXTS):
            tokens, starts = tokens_of(texts[at : at + TEXTS])
            before = np.concatenate((END, tokens[:-1]))
            places = places_in(frequent, tokens)
            pair = places_in(pairs, pairs_in(tokens, frequent))
            # One more element at the end of each array answers for place -1.
            base = np.append(np.log10(counts + 0.5) - space, 0.0)[places]
            score = np.append(pair_scores, 0.0)[pair]
            ends = np.append(starts[1:], len(tokens))
            parts = [slice(s, e) for s, e in zip(starts, ends)]
            picked = lambda values, missing: [values[p][missing[p] < 0] for p in parts]
            sums = np.add.reduceat(base, starts), np.add.reduceat(score, starts)
            lists = picked(tokens, places), picked(before, pair), picked(tokens, pair)
            out.append(pd.DataFrame(dict(zip(fields, (ends - starts, *sums, *lists)))))
        return pd.concat(out) if out else pd.DataFrame(columns=fields)

    kept = [c for c in docs.columns if c != "text"]
    own = F.struct(*kept).alias("own")
    begun = written(docs.withColumn("s", started("text")).select(F.monotonically_increasing_id().alias("_row"), own, "s.*"), "scores")

    asked = begun.select("_row", F.explode(F.arrays_zip("before", "token")).alias("p")).select("_row", "p.*")
    found = asked.join(model.pairs.select("before", "token", F.col("score").alias("pair_score")), ["before", "token"], "left")
    unseen = lambda c: F.collect_list(F.when(F.col("pair_score").isNull(), F.col(c))).alias(f"unseen_{c}")
    found = written(found.groupBy("_row").agg(F.sum("pair_score").alias("pair_score"), unseen("before"), unseen("token")), "pairs-found")

    uses = [(begun, "rare", "base"), (found, "unseen_token", "single"), (found, "unseen_before", "backoff")]
    looked = reduce(DataFrame.unionByName, [t.select("_row", F.explode(c).alias("token"), F.lit(use).alias("use")) for t, c, use in uses])
    looked = looked.join(model.tokens, "token", "left")
    is_base = F.col("use") == "base"
    value = F.when(F.col("use") == "single", F.coalesce("single", F.lit(float(np.log10(model.unknown))))).otherwise(F.coalesce("backoff", F.lit(0.0)))
    looked = looked.groupBy("_row").agg(
        F.count_if(is_base & F.col("n").isNull()).alias("n_unknown"),
        F.sum(F.when(is_base, F.log10(F.coalesce("n", F.lit(0)) + 0.5) - space)).alias("rare_base"),
        F.sum(F.when(~is_base, value)).alias("backed_off"),
    )
    zero = lambda name: F.coalesce(name, F.lit(0))
    return begun.join(found.select("_row", "pair_score"), "_row", "left").join(looked, "_row", "left").select(
        *[F.col("own")[c].alias(c) for c in kept],
        "n_tokens",
        (F.col("n_tokens") - zero("n_unknown")).alias("n_known"),
        (F.col("base_score") + zero("rare_base")).alias("base_score"),
        (F.col("score") + zero("pair_score") + zero("backed_off")).alias("score"),
    )
