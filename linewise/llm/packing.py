"""Packing of tokenized documents into training sequences, similar ones together.

Each document's tokens are projected to a few dimensions by fixed random
vectors. The documents are then range-sorted along a Hilbert curve through
that space, so neighbours in the order have similar tokens, and their tokens
are laid end to end and cut into sequences.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linewise.session import fresh_dir

DIMENSIONS = 3
BITS = 10  # of each coordinate

# Pieces at whose borders the byte-level tokenizer always cuts: a word of Latin
# letters with the space before it, the rest of a run without white space, or
# white space. White space is what Unicode calls so.
SPACE = r"\t-\r \x85\xa0  -     　"
PIECE = re.compile(
    rf" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\W\d_])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
CACHED_PIECES = 1_000_000


# How the tokenizer cuts a text before it merges bytes.
CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """The tokenizer's vocabulary as bytes.

    Its file writes visible Latin-1 characters as they are, and the other
    bytes as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return {bytes(map(byte.__getitem__, piece)): n for piece, n in vocabulary.items()}


class PieceEncoder(dict):
    """Token ids of texts, as bytes. Pieces seen before are looked up, not encoded again.

    New pieces are encoded from the tokenizer's own vocabulary by tiktoken,
    which gives the same ids in less time. Texts with special tokens go
    through the tokenizer whole.
    """

    def __init__(self, path: str, end_id: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = merge_ranks(self.tokenizer)
        self.merges = tiktoken.Encoding("merges", pat_str=CUT, mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([end_id], "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.merges.encode_ordinary(piece)
        self[piece] = encoded = pack_ids(f"<{len(ids)}I", *ids)
        return encoded

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian 32-bit integers."""
        if len(self) > CACHED_PIECES:
            self.clear()
        cut = [PIECE.findall(text or "") for text in texts]
        out = [b"".join([*map(self.__getitem__, pieces), self.end]) for pieces in cut]
        for k, text in enumerate(texts):
            if text and any(s in text for s in self.special):
                own = self.tokenizer.encode(text, add_special_tokens=False).ids
                out[k] = np.array(own, "<u4").tobytes() + self.end
        return out


@lru_cache(maxsize=1)
def encoder(path: str, end_id: int) -> PieceEncoder:
    return PieceEncoder(path, end_id)


def token_vectors(n: int) -> np.ndarray:
    """A fixed random vector for each token id below ``n``."""
    return np.random.default_rng(7).standard_normal((n, DIMENSIONS)).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along a Hilbert curve of integer ``points`` (one row each).

    Skilling's transform: undo the curve's reflections and exchanges from the
    highest bit down, then read the Gray-coded coordinates bit by bit.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips = np.where((x[n - 1] >> bit) & 1 == 1, flips ^ ((1 << bit) - 1), flips)
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, its token ids ``ids`` (binary) and its place ``curve`` on the Hilbert curve."""

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_texts = encoder(tokenizer, end_id).ids
        vectors = token_vectors(1 << 16)
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame[at : at + 256]
                ids = encode_texts(list(part["text"]))
                means = [vectors[np.frombuffer(x, "<u4") & 0xFFFF].mean(0) for x in ids]
                # Means of random vectors lie close to 0; this spreads them over the grid.
                grid = ((np.tanh(4 * np.array(means)) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "curve": hilbert_keys(grid)})
        # Python workers outlive their tasks, and idle ones would keep this memory from other stages.
        encoder(tokenizer, end_id).clear()

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, curve long")


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece of a document.

    A document's tokens are its text's and ``end_id``; a null text has only
    the latter. Every token lies in exactly one piece. Only the last sequence
    of each partition is not full. Rows: ``doc_id``, ``start`` (the document's
    tokens before the piece), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (of the piece in its sequence).

    Tokens are written once to the session's shared folder, so the range sort
    samples and reads them without encoding again. Copies of one document have
    the same place on the curve; a hash spreads them over partitions.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "tokens")
    tokenized(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder).withColumn("spread", F.xxhash64("doc_id"))
    order = ["curve", "spread", "doc_id", "ids"]

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = 0
        first = TaskContext.get().partitionId() << 40
        for frame in frames:
            pieces = []
            for doc_id, ids in zip(frame["doc_id"], frame["ids"]):
                n, start = len(ids) // 4, 0
                while start < n:
                    sequence, offset = divmod(filled, length)
                    size = min(length - offset, n - start)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + size)])
                    pieces.append((doc_id, start, size, crc, n, first + sequence, offset))
                    start, filled = start + size, filled + size
            yield pd.DataFrame(pieces, columns=PIECE_COLUMNS)

    ordered = rows.repartitionByRange("curve", "spread").sortWithinPartitions(*order)
    return ordered.select("doc_id", "ids").mapInPandas(cut, ", ".join(f"{c} long" for c in PIECE_COLUMNS))


PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
