"""Counts of gazetteer files that are delivered again with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import delimited as DL
from linewise.sources.tables import replace_files


def apply_delivery(spark: SparkSession, target: str, lines: DataFrame, delivery: int) -> DataFrame:
    """Count the data lines per file and state code of a delivery into the table at ``target``.

    ``lines`` holds every delivered file in full. The table (``path, key, n,
    delivery``) keeps each file's counts from its latest delivery.
    """
    counts = DL.key_counts(lines, per_file=True).withColumn("delivery", F.lit(delivery))
    return replace_files(spark, target, lines.select("path"), counts)
