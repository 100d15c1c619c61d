"""Jobs over prose files (``text_lines``): words, reversal and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import text as TX
from linewise.plans import sql as SQL
from linewise.functions.fields import base_name, strip_final_cr
from linewise.operators import tokens as TK
from linewise.operators.aggregate import ordered_join
from linewise.operators.lines import with_line_positions
from linewise.operators.ordering import ordinal_by_file
from linewise.session import checkpointed, fresh_dir, table
from linewise.sources import sinks

TABLE = "text_lines"


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, TABLE).select("path", "seq", "line")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's words in order."""
    return TK.tokenize(text_lines(spark, folder))


def reverse_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's words, last first."""
    return TK.reverse_words(text_lines(spark, folder))


def byte_length(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's size in UTF-8 bytes and in characters."""
    return TK.line_sizes(text_lines(spark, folder))


def make_locator(spark: SparkSession, folder: str) -> DataFrame:
    """The ``file/byte_offset`` locator that keys each line in written output."""
    positioned = with_line_positions(text_lines(spark, folder))
    return positioned.select(
        "path",
        "seq",
        TX.locator(base_name("path"), "byte_offset").alias("locator"),
    )


def secondary_sort(spark: SparkSession, folder: str) -> DataFrame:
    """All lines ranked by base name, path, then byte offset descending."""
    positioned = with_line_positions(text_lines(spark, folder)).select(
        "path", "line_no", "byte_offset"
    )
    ranked = ordinal_by_file(
        positioned, base_name("path").asc(), F.col("path").asc(), lines_descending=True
    )
    return ranked.select("ordinal", "path", "byte_offset")


def alphabet_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each text file's output bucket by the initial of its name."""
    paths = text_lines(spark, folder).select("path").distinct()
    file = base_name("path")
    return paths.select("path", file.alias("file"), TX.initial_bucket(file).alias("bucket"))


def explode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The word table: one row per word with its line and position."""
    return TK.explode_tokens(with_line_positions(text_lines(spark, folder)))


def explode_tokens_with_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The word table plus a line-break token closing every line."""
    return TK.explode_tokens(with_line_positions(text_lines(spark, folder)), with_breaks=True)


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with its byte-based sort key."""
    return TK.token_offsets(with_line_positions(text_lines(spark, folder)))


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over the corpus."""
    return TK.word_frequencies(text_lines(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every word, the files and line numbers where it stands."""
    return TK.inverted_index(text_lines(spark, folder))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Words that stand side by side, and how much more often than their own frequencies suggest."""
    return TK.collocations(text_lines(spark, folder))


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of each file."""
    return TK.top_words_per_file(text_lines(spark, folder), 10)


def word_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files containing each word, and its total occurrences."""
    return TK.word_file_counts(text_lines(spark, folder))


def file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, words, bytes, characters and empty lines per file."""
    return TK.file_stats(text_lines(spark, folder))


def concat_reversed_all(spark: SparkSession, folder: str) -> DataFrame:
    """All words of the corpus in one record, last word first."""
    return TK.reverse_corpus(text_lines(spark, folder))


def reverse_document(spark: SparkSession, folder: str) -> DataFrame:
    """One record per file, words and lines reversed; written one record per file."""
    docs = TK.reverse_document(text_lines(spark, folder))
    out = fresh_dir(spark, "reverse_document")
    docs.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reverse_document_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus as one record in the two-space layout; see
    :func:`reverse_document_raw_of`."""
    return reverse_document_raw_of(text_lines(spark, folder))


def reverse_document_raw_of(lines: DataFrame) -> DataFrame:
    """All lines as one record ``(0, text)`` in the layout of a job that
    prepends every token, line breaks included, each followed by two spaces.

    Tokens are the words of a JVM whitespace split of each line (an indented
    line starts with an empty word) plus a final line-break token, ordered by
    file, line and position; the record lists them last first.
    """
    positioned = with_line_positions(lines)
    body = strip_final_cr("line")
    tokens = F.array_append(TX.raw_words(body), F.lit("\n"))
    per_line = positioned.select(
        "path",
        "line_no",
        F.array_join(F.transform(F.reverse(tokens), lambda t: F.concat(t, F.lit("  "))), "").alias(
            "r"
        ),
    )
    per_file = ordered_join(per_line, "path", "line_no", "r", sep="", descending=True)
    return per_file.groupBy().agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("path", "text")), asc=False), lambda s: s["text"]
            ),
            "",
        ).alias("text"),
        F.count(F.lit(1)).alias("_files"),
    ).where(F.col("_files") > 0).select(F.lit(0).cast("bigint").alias("key"), "text")


def reverse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line reversed with its locator parts, written into two bucket
    folders of ``file/byte_offset TAB reversed`` lines, each sorted by file,
    then byte offset descending, with each path's lines in one file."""
    rows = checkpointed(TK.reverse_lines(text_lines(spark, folder)))
    write_reversed_lines(rows, fresh_dir(spark, "reverse_lines"))
    return rows


def locator_text(file: str = "file", offset: str = "byte_offset", value: str = "reversed"):
    return F.concat(
        F.col(file), F.lit("/"), F.col(offset).cast("string"), F.lit("\t"), F.col(value)
    )


def write_reversed_lines(rows: DataFrame, out: str) -> None:
    """Write reversed lines into one folder per bucket, ordered by file bytes
    ascending, then byte offset descending, then path.

    Files of one name are written together; a bucket is spread over many files,
    which read in name order give the bucket's order.
    """
    sinks.write_bucket_ranges(
        rows,
        out,
        "bucket",
        ["file"],
        [F.col("file").asc(), F.col("byte_offset").desc(), F.col("path").asc()],
        locator_text(),
    )


def reverse_lines_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The literal per-line output: ``locator TAB value`` with a trailing LF in
    each value, written as one file ordered by ``name/``, offset descending."""
    rows = write_raw_reversal(TK.raw_reverse_lines(text_lines(spark, folder)), fresh_dir(spark, "reverse_lines_raw"))
    return rows.select("path", "locator", "value")


def write_raw_reversal(rows: DataFrame, out: str) -> DataFrame:
    """Write :func:`~linewise.operators.tokens.raw_reverse_lines` rows as one
    file: locators compared as ``name/`` strings, then offsets descending,
    then paths. Returns the rows in that order."""
    order = [
        F.concat(F.col("_file"), F.lit("/")).asc(),
        F.col("byte_offset").desc(),
        F.col("path").asc(),
    ]
    return sinks.write_single_sorted(rows, out, order, F.concat_ws("\t", "locator", "value"))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent words (exact counts, top-k merge)."""
    return TK.top_words(text_lines(spark, folder), 100)


def approx_distinct_words(spark: SparkSession, folder: str, log_registers: int = 16) -> DataFrame:
    """Distinct words of the corpus, estimated with a HyperLogLog sketch."""
    words = text_lines(spark, folder).select(F.explode(TX.words("line")).alias("w"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("w", log_registers))
    return words.agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("n_words"))


# DuckDB reference SQL over the tables as views, used by the tests.

LINE_WORDS_SQL = f"SELECT path, seq, {SQL.WORDS} AS words FROM text_lines"

REVERSED_WORDS_SQL = f"""SELECT path, seq,
  coalesce(array_to_string(list_reverse({SQL.WORDS}), ' '), '') AS reversed FROM text_lines"""

LINE_SIZES_SQL = r"""SELECT path, seq, strlen(regexp_replace(line, '\r$', ''))::BIGINT AS n_bytes,
  length(regexp_replace(line, '\r$', ''))::BIGINT AS n_chars FROM text_lines"""

LOCATORS_SQL = f"""WITH {SQL.positioned('text_lines')}
SELECT path, seq, {SQL.base('path')} || '/' || byte_offset AS locator FROM pos"""

LINES_BY_FILE_LAST_FIRST_SQL = f"""WITH {SQL.positioned('text_lines')}
SELECT (row_number() OVER (ORDER BY {SQL.base('path')}, path, byte_offset DESC) - 1)::BIGINT AS ordinal,
       path, byte_offset FROM pos"""

FILE_BUCKETS_SQL = f"""SELECT path, {SQL.base('path')} AS file,
  CASE WHEN unicode(upper(left({SQL.base('path')}, 1))) <= 77 THEN 0 ELSE 1 END AS bucket
FROM (SELECT DISTINCT path FROM text_lines)"""

WORD_TABLE_SQL = f"""WITH {SQL.positioned('text_lines')}
SELECT path, line_no, byte_offset, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS token
FROM (SELECT *, {SQL.WORDS} AS w FROM pos)"""

WORD_TABLE_WITH_BREAKS_SQL = f"""WITH {SQL.positioned('text_lines')}
SELECT path, line_no, byte_offset, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS token
FROM (SELECT *, list_append({SQL.WORDS}, chr(10)) AS w FROM pos)"""

TOKEN_SORT_KEYS_SQL = f"""WITH {SQL.positioned('text_lines')}, t AS (
  SELECT path, line_no, byte_offset, (generate_subscripts(w, 1) - 1)::INT AS pos, unnest(w) AS token
  FROM (SELECT *, {SQL.WORDS} AS w FROM pos))
SELECT path, line_no, pos, token,
  (byte_offset + coalesce(sum(strlen(token)) OVER (PARTITION BY path, line_no ORDER BY pos
     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS token_offset FROM t"""

WORD_COUNTS_SQL = f"""SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({SQL.WORDS}) AS word FROM text_lines) GROUP BY word"""

WORD_LINES_SQL = f"""WITH {SQL.positioned('text_lines')}
SELECT word, path, count(*)::BIGINT AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT path, line_no, unnest({SQL.WORDS}) AS word FROM pos) GROUP BY word, path"""

WORD_PAIRS_SQL = f"""WITH w AS (
  SELECT path, seq, unnest({SQL.WORDS}) AS word, generate_subscripts({SQL.WORDS}, 1) AS i FROM text_lines
), p AS (
  SELECT word AS a, lead(word) OVER (PARTITION BY path ORDER BY seq, i) AS b FROM w
), c AS (SELECT a, b, count(*)::BIGINT AS n FROM p WHERE b IS NOT NULL GROUP BY a, b)
SELECT a AS "first", b AS "second", n,
  n * (sum(n) OVER ())::DOUBLE / ((sum(n) OVER (PARTITION BY a))::DOUBLE * (sum(n) OVER (PARTITION BY b))::DOUBLE) AS ratio
FROM c"""

TOP_WORDS_PER_FILE_SQL = f"""WITH c AS (
  SELECT path, word, count(*)::BIGINT AS n
  FROM (SELECT path, unnest({SQL.WORDS}) AS word FROM text_lines) GROUP BY path, word)
SELECT path, rank::INT AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY n DESC, word) AS rank FROM c)
WHERE rank <= 10"""

WORD_FILE_COUNTS_SQL = f"""SELECT word, count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS n
FROM (SELECT path, unnest({SQL.WORDS}) AS word FROM text_lines) GROUP BY word"""

FILE_STATS_SQL = f"""SELECT path, count(*)::BIGINT AS lines, sum(len({SQL.WORDS}))::BIGINT AS words,
  sum(strlen(line) + 1)::BIGINT AS bytes, sum(length(line) + 1)::BIGINT AS chars,
  count(*) FILTER (WHERE len({SQL.WORDS}) = 0)::BIGINT AS empty_lines
FROM text_lines GROUP BY path"""

DOCUMENTS_REVERSED_SQL = f"""SELECT path, {SQL.base('path')} AS file,
  string_agg(coalesce(array_to_string(list_reverse({SQL.WORDS}), ' '), ''), chr(10) ORDER BY seq DESC) AS text
FROM text_lines GROUP BY path"""

CORPUS_REVERSED_SQL = f"""SELECT string_agg(w, ' ' ORDER BY path DESC, seq DESC, i DESC) AS text
FROM (SELECT path, seq, unnest({SQL.WORDS}) AS w, generate_subscripts({SQL.WORDS}, 1) AS i
      FROM text_lines)
HAVING count(*) > 0"""

REVERSED_LINES_SQL = f"""WITH {SQL.positioned('text_lines')}
SELECT path, {SQL.base('path')} AS file, line_no, byte_offset,
  CASE WHEN unicode(upper(left({SQL.base('path')}, 1))) <= 77 THEN 0 ELSE 1 END AS bucket,
  coalesce(array_to_string(list_reverse({SQL.WORDS}), ' '), '') AS reversed FROM pos"""

TOP_WORDS_SQL = f"""WITH c AS (SELECT word, count(*) AS n
  FROM (SELECT unnest({SQL.WORDS}) AS word FROM text_lines) GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n::DOUBLE AS n
FROM c ORDER BY n DESC, word LIMIT 100"""
