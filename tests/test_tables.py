"""Tables kept current file by file, and the four jobs run from folders to folders."""

from __future__ import annotations

import os

import pytest

from linewise.plans.deliveries import apply_delivery
from linewise.plans.exercises import run_exercises
from tests.conftest import lines_frame


def test_a_delivery_replaces_its_files_only(spark, scratch):
    target = os.path.join(scratch, "counts")
    rows = lambda df: sorted(map(tuple, df.collect()))
    first = lines_frame(spark, {"a": ["h", "1,X", "2,X", "3,Y"], "b": ["h", "1,X"], "c": ["h", "1,Z"]})
    assert rows(apply_delivery(spark, target, first, 1)) == [("a", "X", 2, 1), ("a", "Y", 1, 1), ("b", "X", 1, 1), ("c", "Z", 1, 1)]
    # Y vanishes from a, and c has no data line left.
    second = lines_frame(spark, {"a": ["h", "1,X"], "c": ["h"], "d": ["h", "5,X"]})
    after = [("a", "X", 1, 2), ("b", "X", 1, 1), ("d", "X", 1, 2)]
    assert rows(apply_delivery(spark, target, second, 2)) == after
    assert rows(apply_delivery(spark, target, second, 2)) == after
    nothing = lines_frame(spark, {"a": ["h"]}).limit(0)
    assert rows(apply_delivery(spark, target, nothing, 3)) == after


def folder(root: str, name: str, files: dict[str, bytes]) -> str:
    path = os.path.join(root, name)
    os.makedirs(path)
    for file, data in files.items():
        with open(os.path.join(path, file), "wb") as out:
            out.write(data)
    return path


def test_four_jobs_keep_raw_keys_and_refuse_existing_outputs(spark, scratch):
    places = folder(scratch, "places", {"p.csv": b"h\n" + b"a, TX\r\n" * 6 + b'b,"TX"\n,,\n\nc,TX,\n'})
    grades = folder(scratch, "grades", {"g.csv": b'h\n10,  "A"\n20,  "A"\nabs, B\n5, A\n'})
    texts = folder(scratch, "texts", {"t.txt": b"a b\n c d\n\n"})
    outputs = [os.path.join(scratch, f"out{k}") for k in range(4)]
    got = {(r.exercise, r.key): r.text if r.number is None else r.number for r in run_exercises(spark, places, grades, texts, outputs).collect()}
    assert got == {
        (1, " TX"): 6, (1, '"TX"'): 1, (1, ""): 1, (1, "TX"): 1,
        (2, " TX"): 6,
        (3, '  "A"'): 15, (3, " A"): 5,
        (4, "t.txt/0"): "b a", (4, "t.txt/4"): "d c ", (4, "t.txt/9"): "",
    }
    written = [f for f in sorted(os.listdir(outputs[3])) if f.startswith("part-")]
    assert b"".join(open(os.path.join(outputs[3], f), "rb").read() for f in written) == b"t.txt/9\t\nt.txt/4\td c \nt.txt/0\tb a\n"

    fresh = [os.path.join(scratch, f"new{k}") for k in range(3)]
    with pytest.raises(FileExistsError):
        run_exercises(spark, places, grades, texts, [*fresh, outputs[0]])
    assert not any(map(os.path.exists, fresh))
