"""Odd keys, fields, measures and upserts that jobs must get through unharmed."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linewise.operators import aggregate as AG
from linewise.operators import typed as TY
from linewise.plans import files, runs


@pytest.mark.parametrize("inner", ["x" * 1_000_000, '""' * 500_000])
def test_a_very_long_quoted_field_is_read(spark, inner):
    line = spark.createDataFrame([(f'"{inner}", b',)], "line string")
    assert line.select(F.size(TY.csv_fields("line"))).first()[0] == 2


def test_small_measures_keep_their_value_in_means(spark):
    rows = spark.createDataFrame([("a", 1e-12), ("a", 3e-12), ("b", 1e-30), ("b", 3e-30)], "key string, x double")
    means = {r.key: r["mean"] for r in AG.mean_by(rows, "key", "x").collect()}
    assert means == pytest.approx({"a": 2e-12, "b": 2e-30}, rel=1e-12)


def test_upserting_twice_changes_nothing_and_an_empty_batch_is_fine(spark, scratch):
    target = os.path.join(scratch, "totals")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "key string, n bigint")
    read = lambda df: sorted(map(tuple, df.collect()))
    assert read(runs.upsert_keyed(spark, target + "-empty", batch.limit(0), "key")) == []
    assert read(runs.upsert_keyed(spark, target, batch, "key")) == [("a", 1), ("b", 2)]
    assert read(runs.upsert_keyed(spark, target, batch, "key")) == [("a", 1), ("b", 2)]
    assert read(runs.upsert_keyed(spark, target, batch.where("key = 'a'").withColumn("n", F.lit(5).cast("bigint")), "key")) == [("a", 5), ("b", 2)]


def test_frequent_keys_job_writes_to_the_given_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "places.csv").write_text("city,state\n" + "a,TX\n" * 3 + "b,OH\n" * 2)
    out = str(tmp_path / "out")
    found = files.frequent_keys_job(spark, str(tmp_path / "in"), out, threshold=2)
    assert [tuple(r) for r in found.collect()] == [("TX", 3)]
    with pytest.raises(AnalysisException):
        files.frequent_keys_job(spark, str(tmp_path / "in"), out)


def test_key_means_job_writes_means_and_what_it_left_out(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "roster.csv").write_text('name,final,grade\na,10,A\nb,20, A\nc,x,A\nd,7,"B"\n')
    source, out, left_out = (str(tmp_path / n) for n in ("in", "out", "left_out"))
    means = files.key_means_job(spark, source, out, left_out)
    assert [tuple(r) for r in means.collect()] == [("A", 15.0), ("B", 7.0)]
    assert [(r.line_no, r.line, r.reason) for r in spark.read.parquet(left_out).collect()] == [(3, "c,x,A", "bad_measure")]
    with pytest.raises(AnalysisException):
        files.key_means_job(spark, source, out)
    raw = files.key_means_job(spark, source, out + "-raw", raw=True)
    assert [tuple(r) for r in raw.collect()] == [(" A", 20.0), ('"B"', 7.0), ("A", 10.0)]


def test_reverse_document_job_writes_one_record_per_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("one two\n\nthree\n")
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    assert [(r.file, r.text) for r in files.reverse_document_job(spark, source, out).collect()] == [("a.txt", "three\n\ntwo one")]
    with pytest.raises(AnalysisException):
        files.reverse_document_job(spark, source, out)
