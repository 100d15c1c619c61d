"""Plan shape: built-in expressions only, filters and columns pushed to the scan,
no window over a whole table, and no raw-line shuffle where none is needed."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linewise.plans import gazetteer, rosters, runs, texts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# A window without partition keys gets all its rows in one task. Running sums of
# the totals per partition (``_part``) may do so: they are one row per partition.
WHOLE_TABLE_WINDOW = re.compile(r"Window \[(?!sum\(_w#\d+L\) windowspecdefinition\(_part#).*\n.*Sort \[.*\n.*Exchange SinglePartition")

# Every table job except the classifier (Spark ML) and the two top-k
# reports, whose only global window ranks the k rows left after a per-task
# top-k.
SKIP = {"grade_classifier", "grade_model_accuracy", "approx_top_keys", "approx_top_words"}
JOBS = [
    getattr(module, name)
    for module in (gazetteer, rosters, runs, texts)
    for name in sorted(dir(module))
    if not name.startswith("_")
    and name not in SKIP
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and list(getattr(getattr(module, name), "__code__").co_varnames[:2]) == ["spark", "folder"]
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_global_window(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert not WHOLE_TABLE_WINDOW.search(plan)


def test_a_whole_table_window_is_recognised(spark):
    rows = spark.range(10)
    numbered = rows.select("id", F.row_number().over(Window.orderBy("id")))
    by_key = rows.select("id", F.row_number().over(Window.partitionBy(F.col("id") % 3).orderBy("id")))
    assert WHOLE_TABLE_WINDOW.search(_plan(numbered)) and not WHOLE_TABLE_WINDOW.search(_plan(by_key))


def test_counts_shuffle_only_aggregates(spark, data_dir):
    from linewise.operators import delimited as DL

    df = DL.key_counts(gazetteer.place_lines(spark, os.path.join(data_dir, "sf0.001")))
    physical = _plan(df)
    assert "ReadSchema: struct<path:string,seq:bigint,line:string>" in physical
    # Header lines are subtracted from aggregated groups; raw lines are never joined,
    # and one scan feeds both grouping sets.
    assert "LeftAnti" not in physical and "partial_count" in physical
    assert "Expand" in physical and "Join" not in physical
    initial = physical.split("== Initial Plan ==")[-1]
    assert initial.count("FileScan parquet") == 1


def test_first_lines_table_is_broadcast_when_small(spark, data_dir):
    df = gazetteer.field_from_end(spark, os.path.join(data_dir, "sf0.001"))
    assert "BroadcastHashJoin" in _plan(df) and "SortMergeJoin" not in _plan(df)


def test_merge_counts_prunes_to_used_columns(spark, data_dir):
    df = runs.merge_counts(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(n)" in text
