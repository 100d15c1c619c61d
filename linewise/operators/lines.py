"""Operators on *lines frames*: one row per line with ``path``, ``seq`` and ``line``.

``seq`` orders the lines of one file (``path``); it may have gaps. A file's
first line is the row with its lowest ``seq``.

Files are very uneven in size (one file may hold a third of all lines), so
nothing here partitions raw lines by ``path`` alone. Per-file facts are found
with partial aggregations, and per-file running sums are computed over
bounded chunks of ``seq`` (see :func:`with_line_positions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions.text import byte_length

# Width, in bits of ``seq``, of one chunk at each level of the running sums.
# A chunk therefore holds at most 2**16 lines (``(path, seq)`` is unique), and
# four levels cover the whole 64-bit range, so no window ever sees more than
# 65,536 rows of one file however large that file is.
CHUNK_BITS = 16
LEVELS = 4


def first_line_ids(lines: DataFrame, path: str = "path", seq: str = "seq") -> DataFrame:
    """``(path, seq)`` of the first line of every file.

    A partial (map-side) ``min`` per file, so a huge file costs one row per task.
    """
    return lines.groupBy(path).agg(F.min(seq).alias(seq))


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def size_in_bytes(text: str) -> int:
    """A Spark size setting (``10485760b``, ``64m``, ``1g``, ``-1``) in bytes."""
    value = text.strip().lower()
    digits = value.rstrip("bkmgt")
    return int(float(digits) * _UNITS[value[len(digits):]])


def broadcast_if_small(small: DataFrame, text_column: str, limit_bytes: int | None = None) -> DataFrame:
    """Mark ``small`` for broadcast when its measured size fits the bound.

    The size is measured, not estimated: one aggregation counts the rows and
    the bytes of ``text_column``. The bound is the session's
    ``spark.sql.autoBroadcastJoinThreshold`` unless given. Beyond it the
    table is returned as is and the join shuffles.
    """
    return F.broadcast(small) if is_broadcast_size(small, text_column, limit_bytes) else small


def is_broadcast_size(small: DataFrame, text_column: str, limit_bytes: int | None = None) -> bool:
    """Whether ``small``'s measured size fits the broadcast bound (see
    :func:`broadcast_if_small`)."""
    spark = small.sparkSession
    if limit_bytes is None:
        configured = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
        limit_bytes = size_in_bytes(configured) if configured else -1
    if limit_bytes <= 0:
        return False
    rows, text_bytes = small.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))
    ).first()
    return text_bytes + rows * 32 <= limit_bytes


def join_per_file(
    lines: DataFrame, per_file: DataFrame, spread: str, path: str = "path", salts: int = 64
) -> DataFrame:
    """Join lines with a table of one row per file, whatever the file sizes.

    A small per-file table is broadcast. Otherwise the join is salted: each
    line gets a salt from ``spread`` (a column that varies within a file,
    such as the line number) and each file's row is repeated once per salt,
    so one large file's lines spread over ``salts`` tasks instead of one.
    """
    if is_broadcast_size(per_file, path):
        return lines.join(F.broadcast(per_file), path)
    salted = per_file.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    keyed = lines.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread)), F.lit(salts)).cast("int"))
    return keyed.join(salted, [path, "_salt"]).drop("_salt")


def drop_first_lines(lines: DataFrame, path: str = "path", seq: str = "seq") -> DataFrame:
    """All lines but the first of each file, whatever that first line holds.

    The per-file table of first lines is broadcast when its measured size is
    small (one row per file); otherwise the anti-join shuffles on
    ``(path, seq)``, which is unique per line, so a large file spreads over
    all tasks instead of landing in one.
    """
    heads = broadcast_if_small(first_line_ids(lines, path, seq), path)
    return lines.join(heads, [path, seq], "left_anti")


def with_line_positions(
    lines: DataFrame,
    path: str = "path",
    seq: str = "seq",
    size: Column | None = None,
) -> DataFrame:
    """Add ``line_no`` (0-based) and ``byte_offset`` of every line in its file.

    ``byte_offset`` is the sum, over the earlier lines of the file, of their
    UTF-8 byte length (a final CR included) plus one for the LF. ``size`` may
    replace that per-line byte count. Lines without ``path`` or ``seq`` have
    no position and are left out.

    The running sums are hierarchical: lines are grouped in chunks of ``seq``
    (``seq >> 16``), each chunk's local sums come from a window bounded to
    65,536 rows, and the chunk totals are summed again one level up, four
    levels in all. The lines are shuffled once, by ``(path, chunk)``, for
    the window. The chunk totals come from a second, column-pruned scan with
    map-side aggregation, so their shuffle carries one row per chunk and
    task; each upper level's window and totals share one exchange of the
    (much smaller) level table.
    """
    seq_type = lines.schema[seq].dataType
    if not isinstance(seq_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        raise ValueError(
            f"{seq} must be an integer column to number lines; "
            "read files with read_positioned_lines for their line numbers"
        )
    nbytes = (size if size is not None else byte_length(F.col("line")) + 1).cast("bigint")
    names = [f"_c{lvl}" for lvl in range(LEVELS)]

    base = (
        lines.where(F.col(path).isNotNull() & F.col(seq).isNotNull())
        .withColumn("_nb", nbytes)
        .withColumn(names[0], F.shiftright(F.col(seq), CHUNK_BITS))
    )
    w0 = Window.partitionBy(path, names[0]).orderBy(seq)
    before = w0.rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("_ln0", F.row_number().over(w0) - 1).withColumn(
        "_bo0", F.coalesce(F.sum("_nb").over(before), F.lit(0)).cast("bigint")
    )

    # Level tables: the totals of each chunk, then the running sums of chunk
    # totals inside the chunk one level up.
    totals = base.groupBy(path, names[0]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_nb").alias("_b")
    )
    starts: list[DataFrame] = []
    for lvl in range(1, LEVELS):
        up = names[lvl]
        # The top level runs over the whole file: its chunks number at most 2**16.
        partition = [path, up] if lvl < LEVELS - 1 else [path]
        level = totals.withColumn(up, F.shiftright(F.col(names[lvl - 1]), CHUNK_BITS)).repartition(
            *partition
        )
        w = Window.partitionBy(*partition).orderBy(names[lvl - 1]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        starts.append(
            level.select(
                path,
                names[lvl - 1],
                up,
                F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(f"_ln{lvl}"),
                F.coalesce(F.sum("_b").over(w), F.lit(0)).alias(f"_bo{lvl}"),
            )
        )
        totals = level.groupBy(path, up).agg(F.sum("_n").alias("_n"), F.sum("_b").alias("_b"))

    # Fold the upper levels into one start per level-0 chunk.
    chunk_start = starts[0]
    for lvl in range(1, LEVELS - 1):
        chunk_start = chunk_start.join(starts[lvl], [path, names[lvl]], "left")
    chunk_start = chunk_start.select(
        path,
        names[0],
        sum((F.col(f"_ln{lvl}") for lvl in range(1, LEVELS)), F.lit(0)).alias("_lnc"),
        sum((F.col(f"_bo{lvl}") for lvl in range(1, LEVELS)), F.lit(0)).alias("_boc"),
    )

    out = rows.join(chunk_start, [path, names[0]], "left")
    return out.select(
        *[c for c in lines.columns],
        (F.col("_ln0") + F.col("_lnc")).cast("bigint").alias("line_no"),
        (F.col("_bo0") + F.col("_boc")).cast("bigint").alias("byte_offset"),
    )
