"""The literal per-line reversal against a plain Python model of it."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from linewise.operators import tokens as TK
from linewise.plans import texts

SEPARATORS = re.compile(r"[ \t\n\x0b\x0c\r]+")


def jvm_split(line: str) -> list[str]:
    """Words as a JVM split on whitespace runs gives them."""
    if line == "":
        return [""]
    parts = SEPARATORS.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model(rows: list[tuple[str, int, str]]):
    by_path: dict[str, list] = {}
    for path, seq, line in rows:
        by_path.setdefault(path, []).append((seq, line))
    out = []
    for path, lines in by_path.items():
        offset = 0
        for _, line in sorted(lines):
            body = line[:-1] if line.endswith("\r") else line
            name = path.rsplit("/", 1)[-1]
            value = " ".join(reversed(jvm_split(body))) + "\n"
            out.append((path, name, offset, f"{name}/{offset}", value))
            offset += len(line.encode("utf-8")) + 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_and_written_file(spark, data_dir, scale, scratch):
    table = pq.read_table(os.path.join(data_dir, scale, "text_lines.parquet")).to_pylist()
    expected = model([(r["path"], r["seq"], r["line"]) for r in table])
    lines = texts.text_lines(spark, os.path.join(data_dir, scale))
    rows = TK.raw_reverse_lines(lines)
    got = sorted((r.path, r.locator, r.value) for r in rows.collect())
    assert got == sorted((p, loc, v) for p, _, _, loc, v in expected)

    out = os.path.join(scratch, "raw")
    texts.write_raw_reversal(rows, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) == 1
    written = open(os.path.join(out, parts[0]), encoding="utf-8", newline="").read()
    ordered = sorted(expected, key=lambda e: ((e[1] + "/").encode(), -e[2], e[0].encode()))
    assert written == "".join(f"{loc}\t{v}\n" for _, _, _, loc, v in ordered)


def test_document_raw_layout(spark):
    from tests.conftest import lines_frame

    # Made-up files for the test: an indented line, an empty line and a blank one.
    files = {"b.txt": ["a b", " c", ""], "a.txt": ["x\r", "   "]}
    got = texts.reverse_document_raw_of(lines_frame(spark, files)).collect()
    tokens = []
    for path in sorted(files):
        for line in files[path]:
            body = line[:-1] if line.endswith("\r") else line
            tokens += jvm_split(body) + ["\n"]
    assert [(r.key, r.text) for r in got] == [(0, "".join(t + "  " for t in reversed(tokens)))]


def test_float_text_of_grade_means(spark, data_dir):
    import numpy as np

    from linewise.plans import rosters

    def shortest(v: float) -> str:
        f = np.float32(v)
        a = abs(float(f))
        if a != 0 and (a >= 1e7 or a < 1e-3):
            m, e = np.format_float_scientific(f, unique=True, exp_digits=1).split("e")
            m = m.rstrip(".") + (".0" if "." not in m.rstrip(".") else "")
            return f"{m}E{int(e)}"
        s = np.format_float_positional(f, unique=True)
        return s + "0" if s.endswith(".") else s

    folder = os.path.join(data_dir, "sf0.01")
    means = {r.key: r.mean for r in rosters.mean_by(spark, folder).collect()}
    got = {r.key: r.text for r in rosters.format_measure(spark, folder).collect()}
    assert got == {k: shortest(v) for k, v in means.items()}
