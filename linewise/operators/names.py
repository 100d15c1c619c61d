"""Names that may be misspelt forms of more frequent ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def likely_misspelt(names: DataFrame, group: str, name: str) -> DataFrame:
    """``group, name, n, suggestion, suggestion_n`` of every name with a more frequent one that differs by one character.

    ``names`` has one row per group and name with its frequency ``n``. Only names
    of one group are compared. Of several suggestions the most frequent counts,
    then the first in byte order.

    Every name is listed whole and without each of its characters. Names that
    are equal without the character at one place differ by a replaced one; a
    name that is whole what another is without a character lacks that one. The
    best name of each such set is all that its members need, so no pairs are
    formed, and a set holds few names: those that one character can tell apart.
    """
    own = F.struct((-F.col("n")).alias("minus"), F.col(name).alias("name"))
    # Place 0 is before the first character, so the name stays whole.
    places = F.explode(F.sequence(F.lit(0), F.length(name)))
    listed = names.where(F.length(name) > 0).select(group, own.alias("own"), places.alias("at"))
    text, at = F.col("own.name"), F.col("at")
    form = F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))
    # Digests keep the rows short where names are long. They have 32 characters, so no shorter form equals one.
    form = F.when(F.octet_length(form) < 32, form).otherwise(F.md5(form.cast("binary")))
    listed = listed.select(group, "own", "at", form.alias("form"))

    whole = F.col("at") == 0
    same_form = Window.partitionBy(group, "form")
    same_place = Window.partitionBy(group, "form", "at")
    longer = F.min(F.when(~whole, F.col("own"))).over(same_form)
    shorter = F.min(F.when(whole, F.col("own"))).over(same_form)
    near = listed.withColumn("near", F.when(whole, longer).otherwise(F.least(shorter, F.min("own").over(same_place))))
    # Few names have a more frequent one near, so only those are brought together again.
    best = near.where("near.minus < own.minus").groupBy(group, "own").agg(F.min("near").alias("near"))
    return best.select(
        group, F.col("own.name").alias(name), (-F.col("own.minus")).alias("n"),
        F.col("near.name").alias("suggestion"), (-F.col("near.minus")).alias("suggestion_n"),
    )
