"""Bounded samples of labelled texts to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1_000_000


def labelled_sample(labelled: DataFrame, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` distinct rows of ``text`` and ``label``, or all if there are fewer.

    A hash of the text decides, so copies are met together and count once.
    Rows without a text or with a label other than 0 and 1 are left out.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col(label).isin(0, 1)).select("text", label)
    part = F.pmod(F.xxhash64("text"), F.lit(PARTS))
    return rows.where(part < PARTS * max_rows / max(rows.count(), 1)).distinct()
