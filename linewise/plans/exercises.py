"""The four jobs over raw files in one run: counts, frequent keys, means and reversed lines.

Keys are written as the files have them, with their spaces, quotes and case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import delimited as DL
from linewise.operators.aggregate import having_above
from linewise.operators.tokens import raw_reversed
from linewise.plans import sql as SQL
from linewise.plans.gazetteer import THRESHOLD
from linewise.session import path_exists
from linewise.sources import sinks
from linewise.sources import text as TXT


def run_exercises(spark: SparkSession, places: str, rosters: str, texts: str, outputs: Sequence[str]) -> DataFrame:
    """Run all four jobs from input folders to four new ``outputs``, and return the written lines.

    1. Data lines per key of all files under ``places``.
    2. The same for keys with more than five lines.
    3. The mean of the field before the key, over all files under ``rosters``.
    4. All lines under ``texts`` with their words reversed, keyed by file and
       byte offset, the last line of each file first.

    Each folder gets ``key TAB value`` lines in order. Lines of only commas have no
    key and are left out. If one of the outputs exists, nothing is written at all.
    Returns ``exercise`` (1 to 4), ``key``, ``number`` and ``text``.
    """
    if len(outputs) != 4 or len(set(outputs)) != 4:
        raise ValueError("four different output folders are needed")
    taken = [path for path in outputs if path_exists(spark, path)]
    if taken:
        raise FileExistsError(f"output exists: {', '.join(taken)}")

    counts = DL.key_counts(TXT.read_ordered_lines(spark, places), raw=True, no_field="skip")
    sinks.write_key_value(counts, outputs[0], "key", "n")
    frequent = having_above(number_lines(spark, outputs[0]), "number", THRESHOLD)
    sinks.write_key_value(frequent.withColumn("number", F.col("number").cast("long")), outputs[1], "key", "number")
    means = DL.key_mean_stats(TXT.read_ordered_lines(spark, rosters), raw=True, no_field="skip")
    sinks.write_key_value(means, outputs[2], "key", "mean")
    # The writer reads its rows twice: to choose each task's range, then to deal them out.
    reversed_lines = raw_reversed(TXT.read_positioned_lines(spark, texts)).persist(StorageLevel.DISK_ONLY)
    order = [F.concat("_file", F.lit("/")).asc(), F.col("byte_offset").desc(), F.col("path").asc()]
    # The value's own line feed would leave an empty line after each.
    line = F.concat_ws("\t", "locator", F.regexp_replace("value", r"\n\z", ""))
    try:
        sinks.write_sorted(reversed_lines, outputs[3], order, line)
    finally:
        reversed_lines.unpersist()

    numbers = [number_lines(spark, path).withColumn("exercise", F.lit(k)) for k, path in enumerate(outputs[:3], 1)]
    numbers = numbers[0].unionByName(numbers[1]).unionByName(numbers[2]).withColumn("text", F.lit(None).cast("string"))
    lines = spark.read.text(outputs[3], lineSep="\n").select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.lit(None).cast("double").alias("number"),
        F.lit(4).alias("exercise"),
        F.regexp_extract("value", r"(?s)\A[^\t]*\t(.*)\z", 1).alias("text"),
    )
    return numbers.unionByName(lines).select("exercise", "key", "number", "text")


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """``key`` and ``number`` of written lines; a key may hold tabs, a number has none."""
    lines = spark.read.text(path, lineSep="\n")
    key = F.regexp_extract("value", r"(?s)\A(.*)\t[^\t]*\z", 1)
    return lines.select(key.alias("key"), F.substring_index("value", "\t", -1).cast("double").alias("number"))


# DuckDB reference SQL over the tables as views, used by the tests.

WRITTEN_LINES_SQL = f"""WITH counts AS (
  WITH {SQL.keyed('place_lines')} SELECT f[-1] AS key, count(*)::DOUBLE AS number FROM keyed WHERE len(f) > 0 GROUP BY 1),
means AS (
  WITH {SQL.keyed('roster_lines')} SELECT f[-1] AS key, {SQL.exact_mean('measure')} AS number
  FROM keyed WHERE len(f) > 0 AND measure IS NOT NULL GROUP BY 1),
{SQL.positioned('text_lines')}
SELECT 1 AS exercise, key, number, NULL::VARCHAR AS text FROM counts
UNION ALL SELECT 2, key, number, NULL FROM counts WHERE number > 5
UNION ALL SELECT 3, key, number, NULL FROM means
UNION ALL SELECT 4, {SQL.base('path')} || '/' || byte_offset, NULL,
  coalesce(array_to_string(list_reverse({SQL.WORDS}), ' '), '')
    || CASE WHEN len({SQL.WORDS}) > 0 AND regexp_matches(line, '^[ \\t\\x0B\\f\\r]') THEN ' ' ELSE '' END
FROM pos"""
