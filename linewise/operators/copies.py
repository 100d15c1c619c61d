"""Files that hold the same lines as others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.text import byte_length
from linewise.operators.lines import join_per_file, with_line_positions


def copied_files(lines: DataFrame) -> DataFrame:
    """``path, original, copies, lines`` of every file whose lines another file holds too, in the same order.

    ``original`` is the first path of the files with one content, and ``copies``
    how many they are. Lines are compared byte for byte.

    A first pass compares what does not depend on the order of lines, with one
    row per file and task. Only the lines of files that agree in it are
    numbered. The content of a file is then known by 128 bits of hashes over its
    numbered lines, so no file is ever gathered in one task.
    """
    alike = ["lines", "bytes", "mixed"]
    files = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(byte_length("line")).alias("bytes"), F.bit_xor(F.xxhash64("line")).alias("mixed")
    )
    shared = files.groupBy(*alike).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    suspects = files.join(shared, alike, "left_semi").select("path")
    numbered = with_line_positions(join_per_file(lines, suspects, "seq"))

    content = ["_a", "_b", "lines"]
    hashed = [F.bit_xor(F.xxhash64(F.lit(k), "line_no", "line")).alias(name) for k, name in enumerate(content[:2])]
    contents = numbered.groupBy("path").agg(*hashed, F.count(F.lit(1)).alias("lines"))
    groups = contents.groupBy(*content).agg(F.min("path").alias("original"), F.count(F.lit(1)).alias("copies"))
    return contents.join(groups.where("copies > 1"), content).select("path", "original", "copies", "lines")


def copied_files_by_source(sources: dict[str, DataFrame]) -> DataFrame:
    """:func:`copied_files` within each of several lines frames, with the frame's name in ``source``."""
    found = [copied_files(lines).select(F.lit(name).alias("source"), "*") for name, lines in sources.items()]
    return reduce(DataFrame.unionByName, found)
