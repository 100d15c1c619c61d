"""File-to-file jobs: read folders of text files, write text output.

These are the jobs as a batch pipeline runs them: an input folder of files in,
a new output folder out. The per-table jobs in the sibling modules compute the
same results from line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.fields import base_name, strip_final_cr
from linewise.functions.text import initial_bucket, locator_file, locator_offset
from linewise.plans import sql as SQL
from linewise.operators import delimited as DL
from linewise.operators import tokens as TK
from linewise.operators import typed as TY
from linewise.operators.copies import copied_files_by_source
from linewise.operators.lines import with_line_positions
from linewise.operators.ordering import ordinal_by_file
from linewise.plans.gazetteer import THRESHOLD, frequent_keys_of, place_lines, read_key_value_output
from linewise.plans.rosters import measure_quarantine, roster_lines, write_means
from linewise.plans.texts import locator_text, text_lines, write_reversed_lines
from linewise.session import checkpointed, fresh_dir
from linewise.sources import sinks
from linewise.sources import text as TXT


def key_frequencies_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count data lines per state code over every file under ``input_dir``
    (first line of each file skipped) and write ``key TAB n`` lines in key
    order to ``output_dir``, which must not exist. Returns the written rows."""
    counts = DL.key_counts(TXT.read_ordered_lines(spark, input_dir))
    sinks.write_key_value(counts, output_dir, "key", "n")
    return read_key_value_output(spark, output_dir, "bigint")


def frequent_keys_job(spark: SparkSession, input_dir: str, output_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Like :func:`key_frequencies_job`, for the keys with more than ``threshold`` data lines."""
    frequent = frequent_keys_of(TXT.read_ordered_lines(spark, input_dir), threshold)
    sinks.write_key_value(frequent, output_dir, "key", "n")
    return read_key_value_output(spark, output_dir, "bigint")


def key_means_job(
    spark: SparkSession, input_dir: str, output_dir: str, quarantine_dir: str | None = None, raw: bool = False
) -> DataFrame:
    """Mean score per grade over every roster file under ``input_dir`` (first
    lines skipped), written as ``key TAB mean`` lines in key order to
    ``output_dir``, which must not exist. Returns the written rows.

    Lines without a grade or a numeric score go to ``quarantine_dir`` as
    ``path, line_no, line, reason`` when it is given. With ``raw``, grades keep
    their padding and quotes.
    """
    means = write_means(TXT.read_ordered_lines(spark, input_dir), output_dir, raw)
    if quarantine_dir is not None:
        left_out = measure_quarantine(TXT.as_lines_frame(TXT.read_positioned_lines(spark, input_dir)))
        left_out.withColumnRenamed("seq", "line_no").write.mode("errorifexists").parquet(quarantine_dir)
    return means


def reverse_document_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Reverse every text file under ``input_dir`` into one record ``path, file,
    text``, written as Parquet to ``output_dir``, which must not exist."""
    lines = TXT.as_lines_frame(TXT.read_positioned_lines(spark, input_dir))
    TK.reverse_document(lines).write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir)


def typed_files(
    spark: SparkSession, input_dir: str, parse, schema, quarantine_dir: str | None = None
) -> DataFrame:
    """Typed rows of every file under ``input_dir`` (first lines skipped).

    Lines that do not fit go to ``quarantine_dir`` as ``path, line_no, line,
    reason`` when it is given. The parsed lines are checkpointed once, so the
    quarantine and the typed rows do not each repeat the positioning shuffle.
    """
    positioned = TXT.read_positioned_lines(spark, input_dir)
    data = TXT.as_lines_frame(positioned).where(F.col("seq") > 0)
    parsed = checkpointed(parse(data)) if quarantine_dir is not None else parse(data)
    if quarantine_dir is not None:
        TY.quarantined(parsed).withColumnRenamed("seq", "line_no").write.mode(
            "errorifexists"
        ).parquet(quarantine_dir)
    return TY.typed_rows(parsed, schema)


def read_delimited(
    spark: SparkSession,
    input_dir: str,
    schema,
    quarantine_dir: str | None = None,
    empty_numbers_are_null: bool = False,
) -> DataFrame:
    """Comma-delimited files with a header line as a typed table of ``schema``.

    The schema is given, never inferred; lines that do not fit it go to
    ``quarantine_dir`` (see :func:`typed_files`).
    """

    def parse(data):
        return TY.parse_delimited(data, schema, empty_numbers_are_null)

    return typed_files(spark, input_dir, parse, schema, quarantine_dir)


def read_gazetteer(spark: SparkSession, input_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Gazetteer files as a typed table (explicit schema, nothing inferred)."""
    return typed_files(spark, input_dir, TY.parse_gazetteer, TY.GAZETTEER_SCHEMA, quarantine_dir)


def read_roster(spark: SparkSession, input_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Roster files as a typed table (explicit schema, nothing inferred)."""
    return typed_files(spark, input_dir, TY.parse_roster, TY.ROSTER_SCHEMA, quarantine_dir)


def numbered_output(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a written folder in file-name order: ``path, ordinal, text``.

    Part files are named by task number, so file-name order is the written
    order; ``ordinal`` is the global position in that reading.
    """
    positioned = TXT.read_positioned_lines(spark, folder)
    ranked = ordinal_by_file(positioned, F.col("path").asc())
    return ranked.select("path", "ordinal", F.col("line").alias("text"))


def write_key_value(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-state counts as ``key TAB n`` and read the lines back in order."""
    counts = DL.key_counts(place_lines(spark, folder))
    out = fresh_dir(spark, "write_key_value")
    sinks.write_key_value(counts, out, "key", "n")
    return numbered_output(spark, out).select("ordinal", F.col("text").alias("line"))


def write_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Write text lines as ``file/byte_offset TAB line`` into one sorted file per
    initial-letter bucket, then read them back: ``bucket, ordinal, text``.

    Each bucket file is sorted by file name bytes, path, then byte offset, so
    the lines of one file stay together and in order.
    """
    positioned = with_line_positions(text_lines(spark, folder))
    file = base_name("path")
    rows = positioned.select(
        "path",
        file.alias("file"),
        "byte_offset",
        initial_bucket(file).alias("bucket"),
        strip_final_cr("line").alias("line"),
    )
    out = fresh_dir(spark, "write_bucketed")
    sinks.write_bucketed(
        rows,
        out,
        "bucket",
        [F.col("file").asc(), F.col("path").asc(), F.col("byte_offset").asc()],
        locator_text(value="line"),
    )
    written = TXT.read_positioned_lines(spark, out)
    return written.select(
        F.regexp_extract("path", r"bucket=(\d+)/", 1).cast("int").alias("bucket"),
        F.col("line_no").alias("ordinal"),
        F.col("line").alias("text"),
    )


def reverse_lines_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Reverse every line and write the two bucket folders; returns the rows.

    The rows are checkpointed once, so writing them and returning them does
    not compute the reversal twice.
    """
    rows = checkpointed(TK.reverse_lines(lines))
    write_reversed_lines(rows, output_dir)
    return rows


def parse_reversed_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows of written per-line reversal output: ``file, byte_offset, reversed``.

    A line is ``file/byte_offset TAB reversed``; the locator is split at its
    last slash, the line at its first tab.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(output_dir)
    locator = F.substring_index("value", "\t", 1)
    return raw.select(
        locator_file(locator).alias("file"),
        locator_offset(locator).alias("byte_offset"),
        F.regexp_extract("value", r"(?s)\A[^\t]*\t(.*)\z", 1).alias("reversed"),
    )


def parse_locator(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-line reversal over ``text_lines`` and parse its written output."""
    out = fresh_dir(spark, "reverse_lines")
    reverse_lines_job(spark, text_lines(spark, folder), out)
    return parse_reversed_output(spark, out)


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of each line table that were delivered more than once under different paths."""
    tables = {"place_lines": place_lines, "roster_lines": roster_lines, "text_lines": text_lines}
    return copied_files_by_source({name: lines(spark, folder) for name, lines in tables.items()})


# DuckDB reference SQL over the tables as views, used by the tests.

WRITTEN_KEY_VALUE_LINES_SQL = f"""WITH {SQL.keyed('place_lines')}, c AS (
  SELECT key, count(*) AS n FROM keyed WHERE key <> '' GROUP BY key)
SELECT (row_number() OVER (ORDER BY key) - 1)::BIGINT AS ordinal, key || chr(9) || n AS line FROM c"""

WRITTEN_BUCKET_LINES_SQL = f"""WITH {SQL.positioned('text_lines')}, b AS (
  SELECT path, {SQL.base('path')} AS file, byte_offset,
    CASE WHEN unicode(upper(left({SQL.base('path')}, 1))) <= 77 THEN 0 ELSE 1 END AS bucket,
    regexp_replace(line, '\\r$', '') AS line FROM pos)
SELECT bucket,
  (row_number() OVER (PARTITION BY bucket ORDER BY file, path, byte_offset) - 1)::BIGINT AS ordinal,
  file || '/' || byte_offset || chr(9) || line AS text FROM b"""

PARSED_LOCATORS_SQL = f"""WITH {SQL.positioned('text_lines')}
SELECT {SQL.base('path')} AS file, byte_offset,
  coalesce(array_to_string(list_reverse({SQL.WORDS}), ' '), '') AS reversed FROM pos"""

COPIED_FILES_SQL = """WITH files AS (
  SELECT source, path, count(*)::BIGINT AS lines, md5(string_agg(line, chr(10) ORDER BY seq)) AS content
  FROM (SELECT 'place_lines' AS source, path, seq, line FROM place_lines
        UNION ALL SELECT 'roster_lines', path, seq, line FROM roster_lines
        UNION ALL SELECT 'text_lines', path, seq, line FROM text_lines)
  GROUP BY source, path)
SELECT source, path, min(path) OVER (PARTITION BY source, content) AS original,
  count(*) OVER (PARTITION BY source, content) AS copies, lines
FROM files QUALIFY copies > 1"""
