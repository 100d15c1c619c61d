"""Laws that tie the jobs together, checked on real tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linewise.functions import text as TX
from linewise.operators import aggregate as AG
from linewise.operators import delimited as DL
from linewise.operators import tokens as TK
from linewise.plans import rosters, texts


def test_reversing_twice_normalises_whitespace(spark, data_dir):
    lines = texts.text_lines(spark, os.path.join(data_dir, "sf0.01"))
    twice = lines.select(
        F.array_join(TX.words("line"), " ").alias("norm"),
        TX.reverse_words(TX.reverse_words("line")).alias("twice"),
    )
    assert twice.where(F.col("norm") != F.col("twice")).count() == 0


def test_document_equals_reversed_lines_joined(spark, data_dir):
    lines = texts.text_lines(spark, os.path.join(data_dir, "sf0.01"))
    docs = {r.path: r.text for r in TK.reverse_document(lines).collect()}
    per_line = TK.reverse_lines(lines).collect()
    by_path: dict[str, list] = {}
    for r in per_line:
        by_path.setdefault(r.path, []).append((r.line_no, r.reversed))
    joined = {p: "\n".join(t for _, t in sorted(v, reverse=True)) for p, v in by_path.items()}
    assert joined == docs


def test_per_file_counts_sum_to_totals(spark, data_dir):
    from linewise.plans.gazetteer import place_lines

    lines = place_lines(spark, os.path.join(data_dir, "sf0.01"))
    merged = AG.merge_counts(DL.key_counts(lines, per_file=True), "key")
    total = DL.key_counts(lines)
    assert merged.exceptAll(total).count() == 0 and total.exceptAll(merged).count() == 0


def test_per_file_means_merge_to_overall_means(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    per_file = rosters.key_means_by_file(spark, folder)
    merged = {r.key: (r.mean, r.n) for r in AG.merge_means(per_file, "key").collect()}
    overall = {r.key: (r.mean, r.n) for r in rosters.mean_by(spark, folder).collect()}
    assert merged.keys() == overall.keys()
    for k, (m, n) in overall.items():
        assert merged[k][1] == n and abs(merged[k][0] - m) <= 1e-9 * max(1.0, abs(m))


def test_results_do_not_depend_on_split_size(spark, data_dir):
    from linewise.plans.gazetteer import place_lines

    folder = os.path.join(data_dir, "sf0.01")
    before = sorted(tuple(r) for r in DL.key_counts(place_lines(spark, folder)).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in DL.key_counts(place_lines(spark, folder)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_approximations_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lines = texts.text_lines(spark, folder)
    exact = lines.select(F.explode(TX.words("line")).alias("w")).distinct().count()
    est = texts.approx_distinct_words(spark, folder).first().n_words
    assert abs(est - exact) <= 0.02 * exact
    q = rosters.approx_score_quantiles(spark, folder).collect()
    assert all(r.p25 <= r.p50 <= r.p75 for r in q)


def test_grade_model_beats_majority_class(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    predictions = rosters.grade_classifier(spark, folder).cache()
    rows = rosters.roster_rows(spark, folder).count()
    assert predictions.count() == rows
    hits = predictions.where(F.upper("grade") == F.col("predicted")).count()
    majority = predictions.groupBy(F.upper("grade")).count().agg(F.max("count")).first()[0]
    assert hits > 2 * majority
