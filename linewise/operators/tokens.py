"""Word-level operators over lines frames (``path``, ``seq``, ``line``).

Words are maximal runs of characters other than ASCII space, tab, LF,
vertical tab, form feed and CR; other Unicode spaces belong to words. Operators
reverse or count inside a row before any shuffle, so what crosses the
network is already reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import text as TX
from linewise.functions.fields import base_name, strip_final_cr
from linewise.operators.aggregate import global_top_k, ordered_join, top_k_per_group
from linewise.operators.lines import CHUNK_BITS, with_line_positions
from linewise.operators.ordering import with_earlier
from linewise.session import checkpointed


def tokenize(lines: DataFrame) -> DataFrame:
    """``path, seq, words``: each line's words in order (empty array if none)."""
    return lines.select("path", "seq", TX.words("line").alias("words"))


def reverse_words(lines: DataFrame) -> DataFrame:
    """``path, seq, reversed``: each line's words last first, single-spaced."""
    return lines.select("path", "seq", TX.reverse_words("line").alias("reversed"))


def line_sizes(lines: DataFrame) -> DataFrame:
    """``path, seq, n_bytes, n_chars`` of each line without one final CR."""
    body = strip_final_cr("line")
    return lines.select(
        "path", "seq", TX.byte_length(body).alias("n_bytes"), TX.char_length(body).alias("n_chars")
    )


def explode_tokens(positioned: DataFrame, with_breaks: bool = False) -> DataFrame:
    """One row per word: ``path, line_no, byte_offset, pos, token``.

    ``positioned`` carries ``line_no`` and ``byte_offset`` (see
    :func:`~linewise.operators.lines.with_line_positions`). With
    ``with_breaks`` every line also gets a final LF token, so that reordering
    tokens keeps the line structure; its ``pos`` is the line's word count.
    """
    w = TX.words("line")
    if with_breaks:
        w = F.array_append(w, F.lit("\n"))
    return positioned.select(
        "path", "line_no", "byte_offset", F.posexplode(w).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def token_offsets(positioned: DataFrame) -> DataFrame:
    """One row per word with a sort key: the line's byte offset plus the UTF-8
    bytes of the line's earlier words (separators not counted).

    The running byte count is a window per line: its groups are single lines,
    so they are small and spread evenly over tasks whatever the file sizes.
    """
    tokens = explode_tokens(positioned)
    earlier = Window.partitionBy("path", "line_no").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.coalesce(F.sum(F.octet_length("token")).over(earlier), F.lit(0))
    return tokens.select(
        "path",
        "line_no",
        "pos",
        "token",
        (F.col("byte_offset") + before).cast("bigint").alias("token_offset"),
    )


def word_frequencies(lines: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every distinct word over all lines."""
    return (
        lines.select(F.explode(TX.words("line")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_file_counts(lines: DataFrame) -> DataFrame:
    """``word, files, n``: files containing each word, and its occurrences."""
    per_file = (
        lines.select("path", F.explode(TX.words("line")).alias("word"))
        .groupBy("word", "path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.sum("n").cast("bigint").alias("n")
    )


def inverted_index(lines: DataFrame) -> DataFrame:
    """``word, path, n, line_nos``: for every word and file, its occurrences
    and the ascending numbers of the lines that hold it, each once.

    Posting lists are built in pieces of 65,536 lines. Each piece is sorted by
    itself and the sorted pieces are joined, so a word found in every line of a
    huge file is never sorted as a whole.
    """
    words = with_line_positions(lines).select("path", "line_no", F.explode(TX.words("line")).alias("word"))
    pieces = words.groupBy("word", "path", F.shiftright("line_no", CHUNK_BITS).alias("_piece")).agg(
        F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_set("line_no")).alias("_nos")
    )
    joined = F.flatten(F.sort_array(F.collect_list(F.struct("_piece", "_nos")))["_nos"])
    return pieces.groupBy("word", "path").agg(F.sum("_n").alias("n"), joined.alias("line_nos"))


def word_pairs(lines: DataFrame) -> DataFrame:
    """``first, second, n`` of all words that follow each other in a file, over line ends and empty lines too.

    Pairs inside a line are counted where the line is read. For those over line
    ends only each line's first and last word are sorted.
    """
    split = lines.select("path", "seq", TX.words("line").alias("w"))
    size = F.size("w")
    inside = split.where(size > 1).select(
        F.explode(F.arrays_zip(F.slice("w", 1, size - 1).alias("first"), F.slice("w", F.lit(2), size - 1).alias("second"))).alias("p")
    )
    ends = split.where(size > 0).select("path", "seq", F.col("w")[0].alias("second"), F.element_at("w", -1).alias("first"))
    across = with_earlier(ends, "path", "seq", lasts=["first"]).select(F.col("earlier_first").alias("first"), "second")
    return inside.select("p.*").unionByName(across.where("first IS NOT NULL")).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def collocations(lines: DataFrame) -> DataFrame:
    """:func:`word_pairs` with ``ratio``: how many times as often as by chance the two words meet.

    That is ``n * N / (a * b)`` for ``N`` pairs in all, ``a`` of them with this first
    and ``b`` with this second word.
    """
    pairs = checkpointed(word_pairs(lines))
    total = F.lit(float(pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]))
    firsts = pairs.groupBy("first").agg(F.sum("n").alias("a"))
    seconds = pairs.groupBy("second").agg(F.sum("n").alias("b"))
    ratio = F.col("n") * total / (F.col("a").cast("double") * F.col("b"))
    return pairs.join(firsts, "first").join(seconds, "second").select("first", "second", "n", ratio.alias("ratio"))


def top_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """``path, rank, word, n``: each file's ``k`` most frequent words."""
    counts = (
        lines.select("path", F.explode(TX.words("line")).alias("word"))
        .groupBy("path", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k_per_group(counts, "path", "word", "n", k).select("path", "rank", "word", "n")


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, n``: the ``k`` most frequent words of the corpus."""
    return global_top_k(word_frequencies(lines), "word", "n", k).select(
        "rank", "word", F.col("n").cast("double").alias("n")
    )


def file_stats(lines: DataFrame) -> DataFrame:
    """Per file, as a word-count tool reports it: lines, words, bytes, chars and
    empty lines. Every line is counted with its LF; CRs count as stored."""
    nwords = F.size(TX.words("line"))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(nwords).cast("bigint").alias("words"),
        F.sum(TX.byte_length("line") + 1).cast("bigint").alias("bytes"),
        F.sum(TX.char_length("line") + 1).cast("bigint").alias("chars"),
        F.sum(F.when(nwords == 0, 1).otherwise(0)).cast("bigint").alias("empty_lines"),
    )


def reverse_document(lines: DataFrame) -> DataFrame:
    """One record per file: lines last first, each line's words last first,
    joined by LF with no final LF. Lines without words stay empty.

    Lines are reversed inside their rows first; only the per-line strings are
    gathered, chunk by chunk, into the file's record.
    """
    docs = ordered_join(lines, "path", "seq", TX.reverse_words("line"), sep="\n", descending=True)
    return docs.select("path", base_name("path").alias("file"), "text")


def reverse_corpus(lines: DataFrame) -> DataFrame:
    """One record of all words of all files, in reverse (path, seq, position) order.

    No row when there is no word. Each line contributes its reversed words;
    lines, then files, are joined last first.
    """
    per_line = lines.select("path", "seq", TX.reverse_words("line").alias("r")).where(
        F.col("r") != ""
    )
    per_file = ordered_join(per_line, "path", "seq", "r", sep=" ", descending=True)
    # Files are joined last first by path bytes: one global record by design.
    return per_file.groupBy().agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("path", "text")), asc=False), lambda s: s["text"]
            ),
            " ",
        ).alias("text"),
        F.count(F.lit(1)).alias("_files"),
    ).where(F.col("_files") > 0).select("text")


def reverse_lines(lines: DataFrame, pivot: str = "M", buckets: int = 2) -> DataFrame:
    """Every line's words reversed, with its locator parts and output bucket.

    ``path, file, line_no, byte_offset, bucket, reversed``; ``bucket`` is
    chosen by the file's initial (see :func:`~linewise.functions.text.initial_bucket`).
    """
    return reversed_at(with_line_positions(lines), pivot, buckets)


def reversed_at(positioned: DataFrame, pivot: str = "M", buckets: int = 2) -> DataFrame:
    """:func:`reverse_lines` for lines that have ``line_no`` and ``byte_offset`` already."""
    file = base_name("path")
    return positioned.select(
        "path",
        file.alias("file"),
        "line_no",
        "byte_offset",
        TX.initial_bucket(file, pivot, buckets).alias("bucket"),
        TX.reverse_words("line").alias("reversed"),
    )


def raw_reverse_lines(lines: DataFrame) -> DataFrame:
    """:func:`raw_reversed` for a lines frame, whose positions are computed first."""
    return raw_reversed(with_line_positions(lines))


def raw_reversed(positioned: DataFrame) -> DataFrame:
    """Per-line reversal exactly as a JVM ``split("\\\\s+")`` job prints it.

    ``path, locator, value``: the locator is ``file/byte_offset``; the value
    keeps a leading empty word for indented lines and ends with an LF.
    """
    value = F.concat(F.array_join(F.reverse(TX.raw_words(strip_final_cr("line"))), " "), F.lit("\n"))
    return positioned.select(
        "path",
        TX.locator(base_name("path"), "byte_offset").alias("locator"),
        value.alias("value"),
        base_name("path").alias("_file"),
        "byte_offset",
    )
