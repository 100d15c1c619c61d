"""Field, key, word and CSV rules on random lines, against plain Python models."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linewise.functions import fields as FX
from linewise.functions import text as TX
from linewise.operators import typed as TY
from tests.test_csv_brute_force import scan_fields

ALPHABET = [",", '"', " ", "\t", "\r", "\x0b", "\x0c", "a", "b", "ż", " ", "1", "."]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=150)
SEP = re.compile(r"[ \t\n\x0b\x0c\r]+")


def fields_model(line: str) -> list[str]:
    body = line[:-1] if line.endswith("\r") else line
    kept = body.rstrip(",")
    if kept == "" and body != "":
        return []
    return kept.split(",")


def clean_model(field: str) -> str:
    i, j = 0, len(field)
    while i < j and field[i] <= " ":
        i += 1
    while j > i and field[j - 1] <= " ":
        j -= 1
    t = field[i:j]
    return t[1:-1] if len(t) >= 2 and t[0] == '"' and t[-1] == '"' else t


def measure_model(fields: list[str]):
    if len(fields) < 2:
        return None
    raw = fields[-2]
    i, j = 0, len(raw)
    while i < j and raw[i] <= " ":
        i += 1
    while j > i and raw[j - 1] <= " ":
        j -= 1
    t = raw[i:j]
    ok = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t)
    return float(t) if ok else None


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(LINES)
def test_fields_keys_and_measures(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(
        "line",
        FX.split_fields("line").alias("f"),
        FX.line_key("line").alias("k"),
        FX.parse_measure(FX.second_last_field("line")).alias("m"),
    ).collect()
    for r in got:
        f = fields_model(r.line)
        assert r.f == f
        assert r.k == (clean_model(f[-1]) if f else None)
        assert r.m == measure_model(f)


@SETTINGS
@given(LINES)
def test_words_and_csv(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(
        "line",
        TX.words("line").alias("w"),
        TX.raw_words("line").alias("rw"),
        TY.csv_fields("line").alias("c"),
    ).collect()
    for r in got:
        words = [w for w in SEP.split(r.line) if w]
        assert r.w == words
        if r.line == "":
            raw = [""]
        else:
            raw = SEP.split(r.line)
            while raw and raw[-1] == "":
                raw.pop()
        assert r.rw == raw
        assert r.c == scan_fields(r.line)
