"""Grouped counts and means, and merging of partial results.

Every aggregation here is declarative (``groupBy().agg()``), so Spark plans a
partial aggregate before the shuffle and a final one after it: the shuffle
carries one row per group per task, never raw rows.

Means are exact: measures are summed as decimals and divided once at the end,
so the result does not depend on how rows are split into tasks. No decimal type
holds all doubles, so very large and very small measures are summed apart, in
bands of magnitude (:func:`measure_band`). A double sum is kept alongside and
used only for infinite measures or if a decimal sum overflows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions import fields as FX


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# ---------------------------------------------------------------------------
# Generic operators over any DataFrame
# ---------------------------------------------------------------------------


def count_by(df: DataFrame, keys: str | Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(out))


def having_above(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep groups whose final total is strictly above a threshold."""
    return df.where(F.col(column) > F.lit(threshold))


def merge_counts(df: DataFrame, keys: str | Sequence[str], n: str = "n") -> DataFrame:
    """Sum partial counts per key (no threshold)."""
    return df.groupBy(*_cols(keys)).agg(F.sum(n).cast("bigint").alias(n))


SUM_DECIMAL = "decimal(38,16)"
BAND_DIGITS = 8


def measure_band(value: Column, exact: Column) -> Column:
    """The band that a measure is summed in: 0 if it fits the decimal type as ``exact``.

    The others are numbered by magnitude, below 0: each band holds eight powers of ten.
    """
    power = F.floor(F.log10(F.abs(value)) / BAND_DIGITS).cast("int")
    infinite = F.abs(value) == float("inf")
    return F.when(value.isNull() | exact.isNotNull(), 0).otherwise(F.when(infinite, -1).otherwise(power - 1000))


def measure_part(value: Column, exact: Column, band: Column) -> Column:
    """A measure as a decimal, moved by its band's powers of ten; null if infinite."""
    text = value.cast("string")
    exponent = F.when(F.contains(text, F.lit("E")), F.substring_index(text, "E", -1).cast("int")).otherwise(0)
    moved = F.concat(F.substring_index(text, "E", 1), F.lit("E"), exponent - (band + 1000) * BAND_DIGITS)
    return F.when(band == 0, exact).when(band < -1, moved.try_cast(FX.EXACT_DECIMAL))


def band_total(band: Column, exact_sum: Column, rough_sum: Column) -> Column:
    """The sum of a band's measures as a double."""
    power = F.when(band < -1, (band + 1000) * BAND_DIGITS).otherwise(0)
    exact = F.when(band != -1, F.concat(exact_sum.cast("string"), F.lit("E"), power).cast("double"))
    return F.coalesce(exact, rough_sum)


def measure_sums(df: DataFrame, keys: Sequence[str], value: str, exact: Column, weight: Column | None = None) -> DataFrame:
    """Mergeable sums per key and band: ``keys, _band, _m, _sum, _rough``.

    ``_m`` counts measures, ``_sum`` adds them up exactly and ``_rough`` as doubles.
    With ``weight`` every measure counts that many times. Rows without a measure are left out.
    """
    times = F.lit(1) if weight is None else weight
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"), exact.alias("_e"), times.alias("_w"))
    rows = rows.withColumn("_band", measure_band(F.col("_v"), F.col("_e")))
    rows = rows.withColumn("_part", measure_part(F.col("_v"), F.col("_e"), F.col("_band")))
    part = F.col("_part") if weight is None else F.col("_part") * F.col("_w").cast("decimal(11,0)")
    return merged_sums(rows.select(*keys, "_band", F.col("_w").alias("_m"), part.cast(SUM_DECIMAL).alias("_sum"), (F.col("_v") * F.col("_w")).alias("_rough")), keys)


def merged_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up rows of :func:`measure_sums`. A sum with a part missing is null."""
    whole = F.count("_sum") == F.count(F.lit(1))
    return sums.groupBy(*keys, "_band").agg(
        F.sum("_m").cast("bigint").alias("_m"),
        F.when(whole, F.try_sum("_sum")).cast(SUM_DECIMAL).alias("_sum"),
        F.sum("_rough").alias("_rough"),
    )


def means_of(sums: DataFrame, keys: Sequence[str], mean: str = "mean", n: str = "n") -> DataFrame:
    """``keys, mean, n`` from :func:`measure_sums`; keys without a measure give no row.

    A key has few bands; they are added in their order, so the result is always the same.
    """
    total = band_total(F.col("_band"), F.col("_sum"), F.col("_rough"))
    bands = F.sort_array(F.collect_list(F.struct("_band", total.alias("_total"))))
    per_key = sums.where(F.col("_m") != 0).groupBy(*keys).agg(F.sum("_m").alias("_n"), bands.alias("_bands"))
    # One band needs no addition, which would turn -0.0 into 0.0.
    summed = F.aggregate(F.slice("_bands", 2, 1000), F.col("_bands")[0]["_total"], lambda acc, x: acc + x["_total"])
    return per_key.where(F.col("_n") > 0).select(*keys, (summed / F.col("_n")).alias(mean), F.col("_n").cast("bigint").alias(n))


def mean_by(
    df: DataFrame, keys: str | Sequence[str], value: str, exact: Column | None = None
) -> DataFrame:
    """Mean and count of a measure per key; groups without a measure are dropped.

    The result (``mean``, ``n``) can be merged later with :func:`merge_means`.
    """
    exact_col = exact if exact is not None else FX.exact_decimal(F.col(value))
    return means_of(measure_sums(df, _cols(keys), value, exact_col), _cols(keys))


def merge_means(
    df: DataFrame, keys: str | Sequence[str], mean: str = "mean", n: str = "n"
) -> DataFrame:
    """Weighted mean of partial means: sum(mean * n) / sum(n), per key.

    Every partial mean is weighted by its count, so (10, 3) and (20, 1) give
    (12.5, 4). The sums are exact, so row order does not matter. Partial means
    that are null are ignored, and groups whose counts do not total more than 0
    give no row.
    """
    return means_of(weighted_sums(df, keys, mean, n), _cols(keys), mean, n)


def weighted_sums(df: DataFrame, keys: str | Sequence[str], mean: str, n: str) -> DataFrame:
    """:func:`measure_sums` of partial means, each counted ``n`` times."""
    return measure_sums(df, _cols(keys), mean, FX.exact_decimal(F.col(mean)), F.col(n))


def first_per_key(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key: the values of its first row in ``order``.

    A partial ``min`` over a struct led by the order columns, so each task
    sends one candidate per key.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values]))
    g = df.groupBy(*_cols(keys)).agg(first.alias("_first"))
    return g.select(
        *_cols(keys),
        *[F.col("_first")[c].alias(c) for c in order],
        *[F.col("_first")[v].alias(v) for v in values],
    )


def latest_reports(
    df: DataFrame,
    identity: Sequence[str],
    reported_at: str,
    value: str,
) -> DataFrame:
    """The latest report per identity among those whose value is present.

    Identical rows count once: the pick is a max over ``(reported_at, ...)``,
    so repeats cannot change it. Reports arriving late win if they are newer.
    """
    rest = [c for c in df.columns if c not in identity]
    latest = F.max(F.struct(F.col(reported_at), *[F.col(c) for c in rest if c != reported_at]))
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*identity)
        .agg(latest.alias("_r"))
        .select(*identity, *[F.col("_r")[c].alias(c) for c in rest])
    )


def ordered_join(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str,
    value: Column | str,
    sep: str = " ",
    descending: bool = True,
    out: str = "text",
) -> DataFrame:
    """Join each group's strings in ``order`` (last first when ``descending``).

    The strings are joined in two steps: first inside chunks of the order
    column (``order >> 16``, at most 65,536 rows when the order is unique per
    group), then the chunk strings per group. Sorting stays bounded; the
    result is one string per group, so a group's text must fit one row.
    """
    keys = _cols(keys)
    val = F.col(value) if isinstance(value, str) else value
    chunk = F.shiftright(F.col("_o"), 16)

    def joined(o: str, v: str) -> Column:
        items = F.sort_array(F.collect_list(F.struct(F.col(o), F.col(v))), asc=not descending)
        return F.array_join(F.transform(items, lambda s: s[v]), sep)

    parts = (
        df.select(*keys, F.col(order).alias("_o"), val.alias("_v"))
        .withColumn("_chunk", chunk)
        .groupBy(*keys, "_chunk")
        .agg(joined("_o", "_v").alias("_v"))
    )
    return parts.groupBy(*keys).agg(joined("_chunk", "_v").alias(out))


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    item: str,
    score: str,
    k: int,
    rank: str = "rank",
    salts: int = 64,
) -> DataFrame:
    """The ``k`` best items per group: score descending, ties by item ascending.

    Exact in two steps so that one large group never sorts in one task: the
    top ``k`` inside each of ``salts`` hash slices of the group's items, then
    the top ``k`` of those at most ``k * salts`` candidates.
    """
    group = _cols(group)
    order = [F.col(score).desc(), F.col(item).asc()]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(item), F.lit(salts)))
    w_slice = Window.partitionBy(*group, "_slice").orderBy(*order)
    candidates = (
        sliced.withColumn("_r", F.row_number().over(w_slice)).where(F.col("_r") <= k).drop("_r", "_slice")
    )
    w = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def global_top_k(df: DataFrame, item: str, score: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` best rows overall: score descending, ties by item bytes.

    ``orderBy().limit()`` plans a per-task top-k and a merge of ``k`` rows per
    task, never a full sort. The rank window then runs over ``k`` rows.
    """
    top = df.orderBy(F.col(score).desc(), F.col(item).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col(item).asc())
    return top.withColumn(rank, F.row_number().over(w).cast("int"))
