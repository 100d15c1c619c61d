"""Keyed counts and means over comma-delimited files, first line of each file skipped.

A delimited file's first line is a header whatever it holds, so a job must
know each file's first line before it counts. Finding it by shuffling the raw
lines would send a whole large file to one task. Instead the header is folded
into the aggregation (:func:`_key_groups`):

1. one aggregation with two grouping sets reads the lines once: it counts and
   sums them per key (or per file and key), and finds each file's first line
   as a per-file ``min`` over ``(seq, key, measure)``;
2. a second, signed aggregation adds the groups and subtracts each file's
   first line from the group it belongs to.

Both are partial aggregations, so raw lines cross no shuffle at all: the
shuffles carry one row per group and task plus one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions import fields as FX
from linewise.operators import aggregate as AG


def keyed_lines(lines: DataFrame, measure: bool = False, raw: bool = False) -> DataFrame:
    """Add ``key`` (last field, trimmed, unquoted; null when the line has no field)
    and, with ``measure``, the field before it as ``value`` (double), null unless
    it is a decimal number, and its ``band`` and ``part`` for exact sums (see
    :func:`~linewise.operators.aggregate.measure_band`).

    With ``raw`` the key keeps its bytes (no trimming or unquoting), as a plain
    JVM split-and-group job would see it: differently padded keys stay apart.
    """
    key = FX.last_field("line") if raw else FX.line_key("line")
    out = lines.where(F.col("path").isNotNull()).withColumn("key", key)
    if measure:
        second = FX.second_last_field("line")
        out = out.withColumn("value", FX.parse_measure(second)).withColumn("_exact", FX.parse_exact_measure(second))
        out = out.withColumn("band", AG.measure_band(F.col("value"), F.col("_exact")))
        out = out.withColumn("part", AG.measure_part(F.col("value"), F.col("_exact"), F.col("band"))).drop("_exact")
    return out


def _key_groups(
    keyed: DataFrame, measure: bool, raw: bool = False, per_file: bool = False, no_field: str = "raise"
) -> DataFrame:
    """Per ``key`` (or per ``path`` and ``key``): data-line count and measure sums.

    One aggregation with two grouping sets reads the lines once: by ``key``,
    or ``(path, key)`` with ``per_file`` (counts and sums of all lines), and
    by ``path`` (each file's first line, a ``min`` over ``(seq, key,
    measure)``). A second aggregation by the same key then adds the groups and
    subtracts each file's first line from its group. Without ``per_file`` the
    shuffles carry one row per key and task plus one row per file.

    With ``raw``, empty keys are kept and a data line without any field (only
    commas) fails the job, as splitting it and taking its last field would, or
    is left out with ``no_field="skip"``.
    """
    if no_field not in ("skip", "raise"):
        raise ValueError("no_field must be 'skip' or 'raise'")
    present = F.col("key").isNotNull()
    usable = (present if raw else F.coalesce(F.length("key") > 0, F.lit(False))).cast("int")
    head_fields = ["seq", "key"] + (["band", "value", "part"] if measure else [])
    aggs: list[Column] = [
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("_n"),
        F.max(usable).alias("_ok"),
        F.min(F.struct(*head_fields)).alias("_h"),
    ]
    if measure:
        aggs += [
            F.count("value").alias("_m"),
            F.when(F.count("part") == F.count("value"), F.coalesce(F.try_sum("part"), F.lit(0))).alias("_sum"),
            F.sum("value").alias("_rough"),
            F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("_bad"),
        ]
    # A key's measures are summed by band, so a first line never cancels measures of another magnitude.
    key = ["key", "band"] if measure else ["key"]
    if per_file:
        # grouping_id 0: grouped by all; above: by path alone.
        both = keyed.groupingSets([["path", *key], ["path"]], "path", *key).agg(*aggs)
        by_key = F.col("_gid") == 0
        group = ["path", *key]
    else:
        # grouping_id 1: only path aggregated; above: by path alone.
        both = keyed.groupingSets([key, ["path"]], *key, "path").agg(*aggs)
        by_key = F.col("_gid") == 1
        group = key
    h = F.col("_h")
    signed = [
        *([F.col("path")] if per_file else []),
        *[F.when(by_key, F.col(c)).otherwise(h[c]).alias(c) for c in key],
        F.when(by_key, F.col("_n")).otherwise(F.lit(-1)).alias("_n"),
        F.when(by_key, F.col("_ok")).otherwise(F.lit(0)).alias("_ok"),
    ]
    if measure:
        value, part = h["value"], h["part"]
        nothing = F.when(value.isNull(), F.lit(0))
        signed += [
            F.when(by_key, F.col("_m")).otherwise(-value.isNotNull().cast("long")).alias("_m"),
            F.when(by_key, F.col("_sum")).otherwise(F.coalesce(nothing, -part)).cast(AG.SUM_DECIMAL).alias("_sum"),
            F.when(by_key, F.col("_rough")).otherwise(-value).alias("_rough"),
            F.when(by_key, F.col("_bad")).otherwise(-value.isNull().cast("long")).alias("_bad"),
        ]
    totals = [F.sum("_n").alias("n"), F.max("_ok").alias("_ok")]
    if measure:
        totals += [
            F.sum("_m").alias("_m"),
            F.when(F.count("_sum") == F.count(F.lit(1)), F.try_sum("_sum")).cast(AG.SUM_DECIMAL).alias("_sum"),
            F.sum("_rough").alias("_rough"),
            F.sum("_bad").alias("_bad"),
        ]
    out = both.select(*signed).groupBy(*group).agg(*totals)
    if raw and no_field == "raise":
        failing = F.col("key").isNull() & (F.col("n") > 0)
        out = out.withColumn(
            "_ok",
            F.when(failing, F.raise_error(F.lit("a data line has no comma field"))).otherwise(
                F.col("_ok")
            ),
        )
    return out.where(F.col("_ok") == 1).drop("_ok")


def key_counts(lines: DataFrame, per_file: bool = False, raw: bool = False, no_field: str = "raise") -> DataFrame:
    """Data lines per key (``key, n``), or per file and key (``path, key, n``).

    Lines with an empty key are skipped; keys compare as exact bytes. With
    ``raw``, keys are not trimmed or unquoted (see :func:`keyed_lines`), an
    empty line counts under the empty key, and a data line of only commas
    fails the job (with ``no_field="skip"`` it is left out).
    """
    keyed = keyed_lines(lines, raw=raw)
    g = _key_groups(keyed, measure=False, raw=raw, per_file=per_file, no_field=no_field).where(F.col("n") > 0)
    group = ["path", "key"] if per_file else ["key"]
    return g.select(*group, F.col("n").cast("bigint").alias("n"))


def key_measure_sums(
    lines: DataFrame, per_file: bool = False, on_error: str = "skip", raw: bool = False, no_field: str = "raise"
) -> DataFrame:
    """Mergeable exact sums per key and band: ``[path,] key, _band, _m, _sum, _rough``.

    See :func:`~linewise.operators.aggregate.measure_sums`. Data lines
    whose measure is missing or not a number are skipped, or with
    ``on_error="raise"`` fail the job. With ``raw``, keys are treated as in
    :func:`key_counts`.
    """
    if on_error not in ("skip", "raise"):
        raise ValueError("on_error must be 'skip' or 'raise'")
    keyed = keyed_lines(lines, measure=True, raw=raw)
    g = _key_groups(keyed, measure=True, raw=raw, per_file=per_file, no_field=no_field)
    if on_error == "raise":
        # Folded into the measure count, which every result uses, so the
        # check cannot be pruned away.
        failing = F.col("_bad") > 0
        g = g.withColumn(
            "_m",
            F.when(failing, F.raise_error(F.lit("a data line has no numeric measure"))).otherwise(
                F.col("_m")
            ),
        )
    return g.drop("_bad", "n").withColumnRenamed("band", "_band")


def key_mean_stats(
    lines: DataFrame, per_file: bool = False, on_error: str = "skip", raw: bool = False, no_field: str = "raise"
) -> DataFrame:
    """Mean and count of the measure (the field before the key) per key.

    Lines whose measure is not a decimal number are left out (or fail the job
    with ``on_error="raise"``); keys without any measure give no row.
    With ``raw``, keys keep their padding and quotes, as in :func:`key_counts`.
    Columns ``[path,] key, mean, n``.
    """
    sums = key_measure_sums(lines, per_file, on_error, raw, no_field)
    return AG.means_of(sums, ["path", "key"] if per_file else ["key"])


def distinct_keys_per_file(lines: DataFrame) -> DataFrame:
    """Per file: distinct keys and data lines with a non-empty key.

    Files without any such line get zeros.
    """
    g = _key_groups(keyed_lines(lines), measure=False, per_file=True).where(F.col("n") > 0)
    per_file = g.groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_keys"), F.sum("n").cast("bigint").alias("n")
    )
    files = lines.select("path").distinct()
    return files.join(per_file, "path", "left").select(
        "path",
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )
