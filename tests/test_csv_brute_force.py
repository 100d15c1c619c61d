"""The CSV field expression against a plain character scanner, line by line."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from linewise.operators import typed as TY


def _ws(ch: str) -> bool:
    return ch <= " "


def scan_fields(line: str) -> list[str]:
    """Fields by the documented rules, one character at a time."""
    body = line[:-1] if line.endswith("\r") else line
    end = len(body)
    while end > 0 and (_ws(body[end - 1]) or body[end - 1] == ","):
        end -= 1
    body = body[:end]
    if body == "":
        return []
    fields, p = [], 0
    while True:
        q = p
        while q < len(body) and _ws(body[q]):
            q += 1
        value, nxt = None, None
        if q < len(body) and body[q] == '"':
            j = q + 1
            while j < len(body):
                if body[j] == '"':
                    if j + 1 < len(body) and body[j + 1] == '"':
                        j += 2
                        continue
                    break
                j += 1
            if j < len(body):
                k = j + 1
                while k < len(body) and _ws(body[k]):
                    k += 1
                if k == len(body) or body[k] == ",":
                    value, nxt = body[q : j + 1], k
        if value is None:
            comma = body.find(",", q)
            stop = len(body) if comma < 0 else comma
            raw = body[q:stop]
            while raw and _ws(raw[-1]):
                raw = raw[:-1]
            value, nxt = raw, stop
        if len(value) >= 2 and value.startswith('"') and value.endswith('"'):
            value = value[1:-1].replace('""', '"')
        fields.append(value)
        if nxt >= len(body):
            return fields
        p = nxt + 1


# Made-up lines for the test: quoting, padding and dirt in many shapes.
AWKWARD = [
    '', ',,', '  ,  , ', 'a', ' a ', '"a"', ' "a, b" , c ', '"a""b",c', '"a" x, y', '"open, 1, 2',
    'x,"",y', '1,2,,', ',1', ', "a",b', '"q"\r', 'a,\tb\t,\x0bc', '"a"""', '"",""', '  "  spaced  "  ,z', 'ż,"ó,ł"',
]


def test_awkward_lines(spark):
    df = spark.createDataFrame([(x,) for x in AWKWARD], "line string")
    got = [r[0] for r in df.select(TY.csv_fields("line")).collect()]
    assert got == [scan_fields(x) for x in AWKWARD]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["place_lines", "roster_lines"])
def test_every_line_of_the_tables(spark, data_dir, scale, table):
    path = os.path.join(data_dir, scale, f"{table}.parquet")
    lines = [x for x in pq.read_table(path, columns=["line"]).column("line").to_pylist() if x is not None]
    df = spark.read.parquet(path).select("line")
    got = sorted((r[0], tuple(r[1])) for r in df.select("line", TY.csv_fields("line")).collect())
    want = sorted((x, tuple(scan_fields(x))) for x in lines)
    assert got == want


def _is_int(text: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", text) is not None and -(2**31) <= int(text) < 2**31


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gazetteer_quarantine_and_rows(spark, data_dir, scale):
    from linewise.plans import gazetteer

    rows = pq.read_table(os.path.join(data_dir, scale, "place_lines.parquet")).to_pylist()
    first: dict[str, int] = {}
    for r in rows:
        first[r["path"]] = min(first.get(r["path"], r["seq"]), r["seq"])
    expected_bad, expected_rows = [], 0
    for r in rows:
        if r["seq"] == first[r["path"]]:
            continue
        fields = scan_fields(r["line"])
        if not fields:
            continue
        if len(fields) != 10:
            expected_bad.append((r["path"], r["seq"], r["line"], "field_count"))
        elif not all(_is_int(fields[i]) for i in (0, 1, 2, 4, 5, 6)):
            expected_bad.append((r["path"], r["seq"], r["line"], "not_integer"))
        else:
            expected_rows += 1
    folder = os.path.join(data_dir, scale)
    got = sorted(tuple(r) for r in gazetteer.quarantine_gazetteer(spark, folder).collect())
    assert got == sorted(expected_bad)
    assert TY.gazetteer_table(gazetteer.place_lines(spark, folder)).count() == expected_rows


NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roster_means_by_grade(spark, data_dir, scale):
    from decimal import Decimal

    from linewise.plans import rosters

    rows = pq.read_table(os.path.join(data_dir, scale, "roster_lines.parquet")).to_pylist()
    first: dict[str, int] = {}
    for r in rows:
        first[r["path"]] = min(first.get(r["path"], r["seq"]), r["seq"])
    groups: dict[str, list] = {}
    for r in rows:
        if r["seq"] == first[r["path"]]:
            continue
        f = scan_fields(r["line"])
        if len(f) != 9 or not all(x == "" or NUMBER.fullmatch(x) for x in f[3:8]):
            continue
        groups.setdefault(f[8], []).append([Decimal(x) if x else None for x in f[3:8]])
    got = {r.grade: r for r in rosters.test_means_by_grade(spark, os.path.join(data_dir, scale)).collect()}
    assert got.keys() == groups.keys()
    for grade, items in groups.items():
        row = got[grade]
        assert row.rows == len(items)
        for i, name in enumerate(["test1", "test2", "test3", "test4", "final"]):
            values = [v[i] for v in items if v[i] is not None]
            want = float(sum(values)) / len(values) if values else None
            have = getattr(row, name)
            assert (have is None and want is None) or abs(have - want) <= 1e-12 * max(1.0, abs(want))
