"""Letter grades that contradict the scores behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.lines import join_per_file
from linewise.operators.ordering import with_earlier
from linewise.operators.places import ascii_upper

# Best first.
GRADES = ["A+", "A", "A-", "B+", "B", "B-", "C+", "C", "C-", "D+", "D", "D-", "F"]


def grade_inversions(students: DataFrame) -> DataFrame:
    """Add ``passed_by`` and ``passed`` to the ``path, ssn, final, grade`` of students of courses.

    ``passed_by`` counts the classmates with a lower final but a better grade,
    and ``passed`` those with a higher final but a worse one. Students without a
    final or with another grade than :data:`GRADES` are left out.

    Students are counted per course, final and grade first. Running sums over
    these counts then answer for every student, so classmates are never paired,
    and a large course is spread over many tasks.
    """
    place = F.array_position(F.array(*map(F.lit, GRADES)), ascii_upper("grade")).cast("int")
    taking = students.where(F.col("final").isNotNull()).withColumn("_g", place).where("_g > 0")
    names = [f"_g{k}" for k in range(1, len(GRADES) + 1)]
    by_final = taking.groupBy("path", "final").agg(*[F.count_if(F.col("_g") == k).alias(c) for k, c in enumerate(names, 1)])
    lower = with_earlier(by_final, "path", "final", sums=names)
    totals = by_final.groupBy("path").agg(*[F.sum(c).alias(f"all{c}") for c in names])
    counted = join_per_file(lower, totals, "final").select(
        "path",
        "final",
        F.array(*[F.col(f"earlier_{c}") for c in names]).alias("_lower"),
        F.array(*[F.col(f"all{c}") - F.col(f"earlier_{c}") - F.col(c) for c in names]).alias("_higher"),
    )
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + x)
    passed_by = total(F.slice("_lower", F.lit(1), F.col("_g") - 1))
    passed = total(F.slice("_higher", F.col("_g") + 1, F.lit(len(GRADES))))
    return taking.join(counted, ["path", "final"]).select("path", "ssn", "final", "grade", passed_by.alias("passed_by"), passed.alias("passed"))
