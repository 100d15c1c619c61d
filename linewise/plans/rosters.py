"""Jobs over grade rosters (``roster_lines``): Final scores by letter grade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import fields as FX
from linewise.plans import sql as SQL
from linewise.functions.text import java_float_text
from linewise.operators import classify as CL
from linewise.operators import delimited as DL
from linewise.operators import typed as TY
from linewise.operators.lines import drop_first_lines
from linewise.operators.grading import GRADES, grade_inversions as inversions_of
from linewise.operators.ordering import competition_rank
from linewise.plans.gazetteer import place_lines, read_key_value_output
from linewise.session import fresh_dir, table
from linewise.sources import sinks

TABLE = "roster_lines"


def roster_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, TABLE).select("path", "seq", "line")


def mean_by(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of Final scores per letter grade, mergeable by count."""
    return DL.key_mean_stats(roster_lines(spark, folder))


def key_means_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of Final scores per roster file and letter grade."""
    return DL.key_mean_stats(roster_lines(spark, folder), per_file=True)


def measure_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines the mean job cannot use: ``path, seq, line, reason``.

    ``no_key`` when the key is empty (or the line has no field), otherwise
    ``bad_measure`` when the field before the key is missing or not a number.
    """
    return unusable_lines(drop_first_lines(lines))


def unusable_lines(data: DataFrame) -> DataFrame:
    """:func:`measure_quarantine` for lines without the first of each file."""
    keyed = DL.keyed_lines(data, measure=True)
    has_key = F.col("key").isNotNull() & (F.col("key") != "")
    reason = F.when(~has_key, F.lit("no_key")).when(F.col("value").isNull(), F.lit("bad_measure"))
    return keyed.select("path", "seq", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quarantine_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Roster data lines left out of the means, with the reason."""
    return measure_quarantine(roster_lines(spark, folder))


def key_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean Final score per letter grade over all rosters.

    Writes the left-out lines (``path, seq, line, reason``) as a quarantine
    table and the means as ``key TAB mean`` text in key order.
    """
    lines = roster_lines(spark, folder)
    out = fresh_dir(spark, "key_means")
    means = write_means(lines, f"{out}/means")
    measure_quarantine(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return means


def write_means(lines: DataFrame, output_dir: str, raw: bool = False) -> DataFrame:
    """Write the mean per key as ``key TAB mean`` text in key order to
    ``output_dir``, which must not exist; returns the written rows."""
    sinks.write_key_value(DL.key_mean_stats(lines, raw=raw), output_dir, "key", "mean")
    written = read_key_value_output(lines.sparkSession, output_dir, "double")
    return written.select("key", F.col("n").alias("mean"))


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Roster data lines per letter grade, whatever their scores."""
    return DL.key_counts(roster_lines(spark, folder))


def key_and_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Each data line's grade key and numeric Final score (null if not a number)."""
    lines = drop_first_lines(roster_lines(spark, folder))
    key = FX.line_key("line")
    return lines.where(key.isNotNull()).select(
        "path", "seq", key.alias("key"), FX.parse_measure(FX.second_last_field("line")).alias("value")
    )


def format_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Each grade's mean Final score rendered as a 32-bit float is printed."""
    means = DL.key_mean_stats(roster_lines(spark, folder))
    return means.select("key", java_float_text(F.col("mean")).alias("text"))


def roster_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed roster rows (``last_name`` ... ``grade``) of all data lines."""
    return TY.roster_table(roster_lines(spark, folder))


def grade_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every typed roster line's letter grade from its scores.

    ``path, seq, grade, predicted, fold``: each prediction comes from a model
    trained on the other folds (out-of-fold), so its accuracy is honest.
    """
    parsed = TY.parse_roster(drop_first_lines(roster_lines(spark, folder)))
    rows = parsed.where(F.col("reason").isNull())
    return CL.predict_grades(rows, ["path", "seq"])


def grade_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold accuracy of the grade classifier per letter grade.

    ``grade, rows, accuracy``: every roster line is predicted by a model that
    did not see it, so the accuracy shows how well the model generalises.
    """
    predictions = grade_classifier(spark, folder)
    hit = (F.upper(F.col("grade")) == F.col("predicted")).cast("double")
    return predictions.groupBy(F.upper("grade").alias("grade")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(hit).alias("accuracy")
    )


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined data lines per file and reason, gazetteers and rosters together.

    ``path, reason, lines``: the typed-schema rejects of gazetteer files and the
    lines the mean job cannot use in roster files, counted to show which files
    need cleaning.
    """
    places = TY.quarantined(TY.parse_gazetteer(drop_first_lines(place_lines(spark, folder))))
    rosters = measure_quarantine(roster_lines(spark, folder))
    both = places.unionByName(rosters)
    return both.groupBy("path", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def students(lines: DataFrame) -> DataFrame:
    """``path, ssn, final, grade`` of every student of a course, from the last row that names the student.

    Each file is a course; rows without a number for the student are left out.
    """
    parsed = TY.parse_roster(drop_first_lines(lines)).where(F.col("reason").isNull() & (F.col("ssn") != ""))
    last = parsed.groupBy("path", "ssn").agg(F.max(F.struct("seq", "final", "grade")).alias("_r"))
    return last.select("path", "ssn", "_r.final", "_r.grade")


def class_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The rank of every student of each course by Final score, and how many have one."""
    return competition_rank(students(roster_lines(spark, folder)), "path", "final")


def grade_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """For every student, the classmates whose grade and Final score are in the opposite order."""
    return inversions_of(students(roster_lines(spark, folder)))


def test_means_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Per grade: typed rows and the mean of each test score and the Final."""
    rows = roster_rows(spark, folder)
    means = []
    for name in ["test1", "test2", "test3", "test4", "final"]:
        exact = FX.exact_decimal(F.col(name))
        m = F.count(name)
        means.append(
            F.when(
                m > 0,
                F.when(
                    F.count(exact) == m, F.try_sum(exact).cast("double") / m
                ).otherwise(F.sum(name) / m),
            ).alias(name)
        )
    return rows.groupBy("grade").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), *means)


def approx_score_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10000
) -> DataFrame:
    """Quartiles of Final scores per letter grade (Greenwald-Khanna sketches).

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most ``n / accuracy``; its sketches merge across tasks.
    """
    keyed = DL.keyed_lines(drop_first_lines(roster_lines(spark, folder)), measure=True)
    # Nulls are ignored by the count and the sketch; the usable-key flag is
    # an aggregate, so the filter on it stays above the aggregation.
    usable = F.coalesce(F.length("key") > 0, F.lit(False)).cast("int")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    g = keyed.groupBy("key").agg(
        F.count("value").cast("bigint").alias("n"), q.alias("_q"), F.max(usable).alias("_ok")
    )
    return g.where((F.col("_ok") == 1) & (F.col("n") > 0)).select(
        "key", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


# DuckDB reference SQL over the tables as views, used by the tests.

GRADE_MEANS_SQL = f"""WITH {SQL.keyed('roster_lines')}
SELECT key, {SQL.exact_mean('measure')} AS mean, count(measure)::BIGINT AS n
FROM keyed WHERE key <> '' AND measure IS NOT NULL GROUP BY key"""

GRADE_MEAN_ONLY_SQL = f"""WITH {SQL.keyed('roster_lines')}
SELECT key, {SQL.exact_mean('measure')} AS mean
FROM keyed WHERE key <> '' AND measure IS NOT NULL GROUP BY key"""

GRADE_MEANS_BY_FILE_SQL = f"""WITH {SQL.keyed('roster_lines')}
SELECT path, key, {SQL.exact_mean('measure')} AS mean, count(measure)::BIGINT AS n
FROM keyed WHERE key <> '' AND measure IS NOT NULL GROUP BY path, key"""

GRADE_COUNTS_SQL = f"""WITH {SQL.keyed('roster_lines')}
SELECT key, count(*)::BIGINT AS n FROM keyed WHERE key <> '' GROUP BY key"""

GRADE_AND_SCORE_SQL = f"""WITH {SQL.keyed('roster_lines')}
SELECT path, seq, key, TRY_CAST(measure AS DOUBLE) AS value FROM keyed WHERE len(f) > 0"""

UNUSABLE_ROSTER_LINES_SQL = f"""WITH {SQL.keyed('roster_lines')}
SELECT path, seq, line,
       CASE WHEN key IS NULL OR key = '' THEN 'no_key' ELSE 'bad_measure' END AS reason
FROM keyed WHERE key IS NULL OR key = '' OR measure IS NULL"""

COURSE_RANKS_SQL = f"""WITH {SQL.typed('roster_lines', 9)}, last AS (
  SELECT path, f[3] AS ssn, TRY_CAST(f[8] AS DOUBLE) AS final, f[9] AS grade FROM typed
  WHERE f[3] <> '' AND len(list_filter(f[4:8], lambda x: x <> '' AND NOT regexp_full_match(x, {SQL.NUMBER}))) = 0
  QUALIFY row_number() OVER (PARTITION BY path, f[3] ORDER BY seq DESC) = 1)
SELECT path, ssn, final, grade,
  CASE WHEN final IS NOT NULL THEN rank() OVER (PARTITION BY path ORDER BY final DESC NULLS LAST) END::BIGINT AS rank,
  count(final) OVER (PARTITION BY path)::BIGINT AS ranked FROM last"""

GRADE_INVERSIONS_SQL = f"""WITH {SQL.typed('roster_lines', 9)}, last AS (
  SELECT path, f[3] AS ssn, TRY_CAST(f[8] AS DOUBLE) AS final, f[9] AS grade,
    list_position({GRADES!r}, upper(f[9])) AS g FROM typed
  WHERE f[3] <> '' AND len(list_filter(f[4:8], lambda x: x <> '' AND NOT regexp_full_match(x, {SQL.NUMBER}))) = 0
  QUALIFY row_number() OVER (PARTITION BY path, f[3] ORDER BY seq DESC) = 1
), taking AS (SELECT * FROM last WHERE final IS NOT NULL AND g > 0)
SELECT a.path, a.ssn, a.final, a.grade,
  count(*) FILTER (WHERE b.final < a.final AND b.g < a.g)::BIGINT AS passed_by,
  count(*) FILTER (WHERE b.final > a.final AND b.g > a.g)::BIGINT AS passed
FROM taking a JOIN taking b USING (path) GROUP BY a.path, a.ssn, a.final, a.grade"""
