"""Merging partial results that earlier runs reported, and upserting totals.

Reports may repeat, arrive late or be corrected by a newer report for the same
run and key; the newest non-null report of each (run, key) wins.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from linewise.operators import aggregate as AG
from linewise.plans import sql as SQL
from linewise.operators import delimited as DL
from linewise.plans.gazetteer import place_lines
from linewise.plans.rosters import roster_lines
from linewise.session import fresh_dir, table


def merged_counts(tally: DataFrame) -> DataFrame:
    """``key, n``: per key, the sum over runs of each run's latest count."""
    latest = AG.latest_reports(tally, ["run_id", "key"], "reported_at", "n")
    return AG.merge_counts(latest, "key", "n")


def merged_means(scores: DataFrame) -> DataFrame:
    """``grade, mean, n``: count-weighted mean of each run's latest mean."""
    latest = AG.latest_reports(scores, ["run_id", "grade"], "reported_at", "mean")
    return AG.merge_means(latest, "grade", "mean", "n")


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per state code merged from the runs' latest count reports."""
    return merged_counts(table(spark, folder, "tally_runs"))


def monthly_totals(tally: DataFrame) -> DataFrame:
    """``key, month, n``: each key's merged total as it was known at the end of every month with a report for it.

    A report counts as its change against the run's earlier report for the key.
    The changes are summed by month and then added up from month to month, so a
    correction counts from its own month on.
    """
    reports = tally.where(F.col("n").isNotNull()).groupBy("run_id", "key", "reported_at").agg(F.max("n").alias("n"))
    earlier = F.lag("n", 1, 0).over(Window.partitionBy("run_id", "key").orderBy("reported_at"))
    changes = reports.select("key", F.trunc("reported_at", "month").alias("month"), (F.col("n") - earlier).alias("change"))
    months = changes.groupBy("key", "month").agg(F.sum("change").alias("change"))
    total = F.sum("change").over(Window.partitionBy("key").orderBy("month"))
    return months.select("key", "month", total.alias("n"))


def tally_history(spark: SparkSession, folder: str) -> DataFrame:
    """How the merged total of every state code stood at the end of each month."""
    return monthly_totals(table(spark, folder, "tally_runs"))


def merge_means(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean Final score per grade merged from the runs' reports."""
    return merged_means(table(spark, folder, "score_runs"))


def upsert_keyed(spark: SparkSession, target: str, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into the keyed table at ``target`` and return its rows.

    The table is a folder of versions (``version=N``). An upsert writes version
    N+1: the previous rows whose key is not updated, plus the updates. A new
    version appears only when its write job commits, and values are absolute,
    so applying the same batch twice leaves the same rows.
    """
    stored = StructType([*updates.schema, StructField("version", IntegerType())])
    try:
        current = spark.read.schema(stored).parquet(target)
        latest = current.agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        current, latest = None, None
    version = 0 if latest is None else latest + 1
    rows = updates
    if current is not None:
        kept = current.where(F.col("version") == latest).drop("version")
        rows = kept.join(updates.select(key), key, "left_anti").unionByName(updates)
    rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(
        target
    )
    return spark.read.schema(stored).parquet(target).where(F.col("version") == version).drop("version")


def tally_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Merged run totals plus this batch's data-line counts, per state code."""
    merged = merge_counts(spark, folder).withColumnRenamed("n", "_old")
    batch = DL.key_counts(place_lines(spark, folder)).withColumnRenamed("n", "_new")
    return merged.join(batch, "key", "full").select(
        "key", (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("bigint").alias("n")
    )


def score_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Merged run means combined with this batch's scores, weighted by count.

    The runs contribute mean x n per kept report; the batch contributes the
    exact sum of its scores, so no batch mean is rounded before weighting.
    """
    scores = table(spark, folder, "score_runs")
    latest = AG.latest_reports(scores, ["run_id", "grade"], "reported_at", "mean")
    runs = AG.weighted_sums(latest, "grade", "mean", "n")
    batch = DL.key_measure_sums(roster_lines(spark, folder)).withColumnRenamed("key", "grade")
    return AG.means_of(AG.merged_sums(runs.unionByName(batch), ["grade"]), ["grade"])


def tally_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert per-state totals (runs plus batch) into the table at ``target``, keyed by key.

    Without a target a new table is started.
    """
    target = target or fresh_dir(spark, "tally_totals")
    return upsert_keyed(spark, target, tally_totals(spark, folder), "key")


def score_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert per-grade weighted means (runs plus batch) into the table at ``target``, keyed by grade.

    Without a target a new table is started.
    """
    target = target or fresh_dir(spark, "score_totals")
    return upsert_keyed(spark, target, score_totals(spark, folder), "grade")


# DuckDB reference SQL over the tables as views, used by the tests.

MERGED_COUNTS_SQL = f"""WITH {SQL.latest('tally_runs', 'key', 'n')}
SELECT key, sum(n)::BIGINT AS n FROM kept GROUP BY key"""

MONTHLY_TOTALS_SQL = """WITH reports AS (SELECT DISTINCT run_id, key, n, reported_at FROM tally_runs WHERE n IS NOT NULL),
months AS (SELECT DISTINCT key, date_trunc('month', reported_at)::DATE AS month FROM reports),
known AS (
  SELECT m.key, m.month, arg_max(r.n, (r.reported_at, r.n)) AS n
  FROM months m JOIN reports r ON r.key = m.key AND r.reported_at < m.month + INTERVAL 1 MONTH
  GROUP BY m.key, m.month, r.run_id)
SELECT key, month, sum(n)::BIGINT AS n FROM known GROUP BY key, month"""

MERGED_MEANS_SQL = f"""WITH {SQL.latest('score_runs', 'grade', 'mean')}
SELECT grade, sum(mean * n) / sum(n) AS mean, sum(n)::BIGINT AS n
FROM kept GROUP BY grade HAVING sum(n) > 0"""

TALLY_TOTALS_SQL = f"""WITH {SQL.latest('tally_runs', 'key', 'n')}, {SQL.keyed('place_lines')},
merged AS (SELECT key, sum(n) AS n FROM kept GROUP BY key),
batch AS (SELECT key, count(*) AS n FROM keyed WHERE key <> '' GROUP BY key)
SELECT key, (coalesce(merged.n, 0) + coalesce(batch.n, 0))::BIGINT AS n
FROM merged FULL OUTER JOIN batch USING (key)"""

SCORE_TOTALS_SQL = f"""WITH {SQL.latest('score_runs', 'grade', 'mean')}, {SQL.keyed('roster_lines')},
parts AS (
  SELECT grade, mean * n AS s, n FROM kept
  UNION ALL
  SELECT key AS grade,
         sum(TRY_CAST(TRY_CAST(measure AS DOUBLE) AS DECIMAL(26,10)))::DOUBLE AS s, count(measure) AS n
  FROM keyed WHERE key <> '' AND measure IS NOT NULL GROUP BY key)
SELECT grade, sum(s) / sum(n) AS mean, sum(n)::BIGINT AS n FROM parts GROUP BY grade HAVING sum(n) > 0"""
