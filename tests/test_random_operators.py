"""Core operators on random inputs, against plain Python models."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linewise.operators import aggregate as AG
from linewise.operators import tokens as TK
from linewise.operators.lines import with_line_positions
from linewise.plans.runs import merged_counts

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

LINE = st.text(alphabet=["a", "b", " ", "ż", "\r", "—"], max_size=6)
SEQ = st.one_of(st.integers(0, 200), st.integers(0, 2**62))
FILES = st.dictionaries(
    st.sampled_from(["f1", "d/f2", "d/e/f3", "f4"]),
    st.dictionaries(SEQ, LINE, min_size=1, max_size=40),
    min_size=1,
)


def _frame(spark, files):
    rows = [(p, s, line) for p, lines in files.items() for s, line in lines.items()]
    return spark.createDataFrame(rows, "path string, seq bigint, line string")


@SETTINGS
@given(FILES)
def test_positions(spark, files):
    got = {(r.path, r.seq): (r.line_no, r.byte_offset) for r in with_line_positions(_frame(spark, files)).collect()}
    want = {}
    for path, lines in files.items():
        offset = 0
        for i, seq in enumerate(sorted(lines)):
            want[(path, seq)] = (i, offset)
            offset += len(lines[seq].encode("utf-8")) + 1
    assert got == want


@SETTINGS
@given(FILES)
def test_reverse_document(spark, files):
    got = {r.path: r.text for r in TK.reverse_document(_frame(spark, files)).collect()}
    want = {
        path: "\n".join(" ".join(reversed(lines[s].split())) for s in sorted(lines, reverse=True))
        for path, lines in files.items()
    }
    # The alphabet's only separators are the space and CR, both of which str.split() splits on.
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("pqr"), st.sampled_from("abcdefghij"), st.integers(1, 5)), min_size=1, max_size=60))
def test_top_k_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, item string, n int")
    counts = df.groupBy("g", "item").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n")
    got = sorted(tuple(r) for r in AG.top_k_per_group(counts, "g", "item", "n", 3, salts=4).select("g", "rank", "item", "n").collect())
    totals: dict = {}
    for g, item, n in rows:
        totals[(g, item)] = totals.get((g, item), 0) + n
    want = []
    for g in {g for g, _ in totals}:
        items = sorted(((-n, item) for (gg, item), n in totals.items() if gg == g))[:3]
        want += [(g, i + 1, item, -neg) for i, (neg, item) in enumerate(items)]
    assert got == sorted(want)


REPORT = st.tuples(
    st.integers(1, 3), st.sampled_from(["TX", "tx", "CA"]), st.one_of(st.none(), st.integers(0, 50)), st.integers(0, 5)
)


@SETTINGS
@given(st.lists(REPORT, min_size=1, max_size=40))
def test_latest_reports_merge(spark, reports):
    base = datetime(2026, 1, 1)
    # Reports with the same run, key and time are copies of one report.
    first: dict = {}
    for run, key, n, day in reports:
        first.setdefault((run, key, day), n)
    rows = [(run, key, first[(run, key, day)], base + timedelta(days=day)) for run, key, _, day in reports]
    df = spark.createDataFrame(rows, "run_id bigint, key string, n bigint, reported_at timestamp_ntz")
    got = {r.key: r.n for r in merged_counts(df).collect()}
    latest: dict = {}
    for run, key, n, at in rows:
        if n is None:
            continue
        if (run, key) not in latest or at > latest[(run, key)][0]:
            latest[(run, key)] = (at, n)
    want: dict = {}
    for (run, key), (_, n) in latest.items():
        want[key] = want.get(key, 0) + n
    assert got == want


TEMPLATES = [
    "LatD,State", "x, TX", 'y,"TX"', "z,tx", "", ",,", "a,b,,", " \r", "q, 12.5 ,B", "q,n/a,B",
    "q,1e1,B", "q,-3,B\r", "w,  7.25,  \"B\"", "only", "k, 9 ,", "\"a,b\", 4, C",
]
DATA = st.dictionaries(
    st.sampled_from(["g/a.csv", "g/b.csv", "h/a.csv"]),
    st.dictionaries(st.integers(0, 10**6), st.sampled_from(TEMPLATES), min_size=1, max_size=30),
    min_size=1,
)


def _model(files):
    from decimal import Decimal

    from tests.test_random_lines import clean_model, fields_model, measure_model

    counts, per_file, sums = {}, {}, {}
    for path, lines in files.items():
        for seq in sorted(lines)[1:]:
            f = fields_model(lines[seq])
            key = clean_model(f[-1]) if f else None
            if not key:
                continue
            counts[key] = counts.get(key, 0) + 1
            per_file[(path, key)] = per_file.get((path, key), 0) + 1
            m = measure_model(f)
            if m is not None:
                raw = f[-2].strip("".join(chr(i) for i in range(0x21)))
                total, n = sums.get(key, (Decimal(0), 0))
                sums[key] = (total + Decimal(raw), n + 1)
    means = {k: (float(t) / n, n) for k, (t, n) in sums.items()}
    return counts, per_file, means


@SETTINGS
@given(DATA)
def test_key_counts_and_means(spark, files):
    from linewise.operators import delimited as DL

    counts, per_file, means = _model(files)
    lines = _frame(spark, files)
    assert {r.key: r.n for r in DL.key_counts(lines).collect()} == counts
    assert {(r.path, r.key): r.n for r in DL.key_counts(lines, per_file=True).collect()} == per_file
    got = {r.key: (r.mean, r.n) for r in DL.key_mean_stats(lines).collect()}
    assert got.keys() == means.keys()
    for k, (m, n) in means.items():
        assert got[k][1] == n and abs(got[k][0] - m) <= 1e-12 * max(1.0, abs(m))


FILE_TEXT = st.lists(
    st.text(alphabet=["a", "ż", " ", "\r", "—", "b"], max_size=12), min_size=1, max_size=25
).map(lambda ls: "\n".join(ls))


NAMES = st.lists(
    st.text(alphabet=list("aMmNnz019_-.(ŁłŻżśßéÉ") + ["ŉ", "ǆ"], min_size=1, max_size=5),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(NAMES)
def test_initial_buckets(spark, names):
    from linewise.functions import text as TX

    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r[0] for r in df.select(TX.initial_bucket("f")).collect()]
    assert got == [0 if ord(n[0].upper()[0]) <= ord("M") else 1 for n in names]
