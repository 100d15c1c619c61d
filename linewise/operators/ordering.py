"""Sorting, ranking and bucketing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import checkpointed

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def with_ordinal(df: DataFrame, *order: Column, out: str = "ordinal") -> DataFrame:
    """Add the 0-based rank of every row in a global order.

    A range-partitioned sort spreads the rows over all tasks (large groups
    included, since the sort key splits them). Each task numbers its rows;
    the sorted, numbered rows are checkpointed so the numbering is stable,
    and each partition's start is the running total of the row counts of the
    partitions before it. That table has one row per partition, a bounded
    size, so it is broadcast.
    """
    numbered = checkpointed(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    local = F.col("_id") - F.shiftleft(part, _ROW_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(out, (F.col("_start") + local).cast("bigint"))
        .drop("_id", "_part", "_start")
    )


def with_running_total(
    df: DataFrame, weight: str, *order: Column, out: str = "start"
) -> DataFrame:
    """Add the sum of ``weight`` over all rows before each row in a global order.

    Like :func:`with_ordinal`, the rows are range-sorted, numbered and
    checkpointed; each partition's rows get a running sum inside the
    partition (a window per partition, which holds one task's rows), and
    partition totals are summed over partitions, a table of one row per
    partition that is broadcast.
    """
    numbered = checkpointed(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_id"), _ROW_BITS))
    inside = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    totals = numbered.groupBy("_part").agg(F.sum(weight).alias("_w"))
    starts = totals.select(
        "_part",
        F.coalesce(
            F.sum("_w").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_part_start"),
    )
    return (
        numbered.withColumn("_in", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .join(F.broadcast(starts), "_part")
        .withColumn(out, (F.col("_part_start") + F.col("_in")).cast("bigint"))
        .drop("_id", "_part", "_part_start", "_in")
    )


def ordinal_by_file(
    positioned: DataFrame, *file_order: Column, lines_descending: bool = False
) -> DataFrame:
    """Rank every line globally: files in ``file_order``, then lines by number
    (last line first with ``lines_descending``). Adds ``ordinal``.

    Only the per-file table (one row per file) is sorted; a line's ordinal is
    its file's start plus its place in the file, so the lines themselves are
    never sorted or shuffled for the ranking.
    """
    from linewise.operators.lines import join_per_file

    files = positioned.groupBy("path").agg(F.count(F.lit(1)).alias("_lines"))
    starts = with_running_total(files, "_lines", *file_order, out="_start")
    place = (
        F.col("_lines") - 1 - F.col("line_no") if lines_descending else F.col("line_no")
    )
    return join_per_file(positioned, starts, "line_no").withColumn(
        "ordinal", (F.col("_start") + place).cast("bigint")
    ).drop("_lines", "_start")


def competition_rank(df: DataFrame, group: str, score: str, rank: str = "rank", ranked: str = "ranked") -> DataFrame:
    """Add 1 plus the number of rows of the group with a higher ``score``, and the group's rows with a score.

    Equal scores share a rank; a row without a score has none. Rows are counted
    per group and score first and the running sums go over these counts, so a
    large group is never sorted as a whole.
    """
    counts = df.where(F.col(score).isNotNull()).groupBy(group, score).agg(F.count(F.lit(1)).alias("_n"))
    scores = Window.partitionBy(group).orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.select(group, score, (F.coalesce(F.sum("_n").over(scores), F.lit(0)) + 1).alias(rank))
    totals = counts.groupBy(group).agg(F.sum("_n").alias(ranked))
    out = df.join(above, [group, score], "left").join(totals, group, "left")
    return out.select(*df.columns, rank, F.coalesce(ranked, F.lit(0)).cast("bigint").alias(ranked))


def with_earlier(df: DataFrame, group: str, order: str, sums: Sequence[str] = (), lasts: Sequence[str] = ()) -> DataFrame:
    """Add what the earlier rows of a row's group hold, as ``earlier_<column>``.

    That is the total of each column of ``sums`` (0 for the first row) and the
    latest value that is not null of each column of ``lasts``. Rows
    need a ``group``.

    The rows are range-sorted by group and order, so a large group spreads over
    many tasks. At most one group runs on from one task's rows into the next, so
    what earlier tasks hold of it is a table of one row per task at most, which
    is broadcast.
    """
    numbered = checkpointed(df.orderBy(group, order).withColumn("_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_id"), _ROW_BITS))
    columns = [*sums, *lasts]

    def so_far(partition: list[str], by: str) -> list[Column]:
        rows = Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return [F.sum(c).over(rows) for c in sums] + [F.last(c, ignorenulls=True).over(rows) for c in lasts]

    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_id"))).alias(c) for c in lasts]
    parts = numbered.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in sums], *latest)
    place = F.row_number().over(Window.partitionBy(group).orderBy("_part"))
    starts = parts.select(group, "_part", place.alias("_place"), *[v.alias(f"_start_{c}") for c, v in zip(columns, so_far([group], "_part"))])
    starts = starts.where("_place > 1").drop("_place")

    inside = numbered.select("*", *[v.alias(f"_in_{c}") for c, v in zip(columns, so_far([group, "_part"], "_id"))])
    joined = inside.join(F.broadcast(starts), [group, "_part"], "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    totals = [(zero(f"_start_{c}") + zero(f"_in_{c}")).alias(f"earlier_{c}") for c in sums]
    values = [F.coalesce(f"_in_{c}", f"_start_{c}").alias(f"earlier_{c}") for c in lasts]
    return joined.select(*df.columns, *totals, *values)
