"""Hand-written inputs for the splitting, trimming, reversal and bucketing rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linewise.functions import fields as FX
from linewise.functions import text as TX
from linewise.operators import aggregate as AG
from linewise.operators import delimited as DL
from linewise.operators import tokens as TK
from linewise.operators import typed as TY
from linewise.operators.lines import drop_first_lines, with_line_positions
from tests.conftest import lines_frame


def _counts(df) -> dict:
    return {r["key"]: r["n"] for r in df.collect()}


def test_keys_are_trimmed_and_unquoted(spark):
    lines = lines_frame(spark, {"a.csv": ["h", "x, K", "y,K", 'z,"K"', "w,\tK  ", "v,k"]})
    assert _counts(DL.key_counts(lines)) == {"K": 4, "k": 1}


def test_trailing_commas_and_empty_lines(spark):
    lines = lines_frame(spark, {"a.csv": ["h", "", "x,K", "a,b,,", ",,", "   "]})
    # The empty line, the comma-only line and the blank line have no key.
    assert _counts(DL.key_counts(lines)) == {"K": 1, "b": 1}


def test_split_fields_follow_jvm_split(spark):
    df = spark.createDataFrame([("a,b,,",), ("",), (",,",), (",a",), ("x\r",)], "line string")
    got = [r[0] for r in df.select(FX.split_fields("line")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a"], ["x"]]


def test_header_only_file_gives_no_rows_and_zero_count(spark):
    lines = lines_frame(spark, {"a.csv": ["LatD,State"]})
    assert DL.key_counts(lines).count() == 0
    passing = AG.having_above(DL.key_counts(lines), "n", 5)
    assert passing.agg(F.count(F.lit(1))).first()[0] == 0


def test_first_line_dropped_per_file_even_if_data(spark):
    lines = lines_frame(spark, {"a.csv": ["h", "x", "h"], "b.csv": ["h", "x", "h"]})
    kept = drop_first_lines(lines).collect()
    assert sorted((r.path, r.line) for r in kept) == [
        ("a.csv", "h"), ("a.csv", "x"), ("b.csv", "h"), ("b.csv", "x")
    ]


def test_threshold_applies_to_totals_over_files(spark):
    lines = lines_frame(
        spark,
        {"a.csv": ["h"] + ["1,K"] * 3 + ["1,L"] * 5, "b.csv": ["h"] + ["1,K"] * 3},
    )
    assert _counts(AG.having_above(DL.key_counts(lines), "n", 5)) == {"K": 6}


def test_means_skip_bad_measures_and_drop_header_measure(spark):
    # The second file has no header: its first line is dropped though it holds a score.
    lines = lines_frame(
        spark,
        {
            "a.csv": ["Final,Grade", "x,10,A", "x,oops,A", "x, 20 ,A", "y,92.0e0,B", "K"],
            "b.csv": ["x,99,A", "x,30,A"],
        },
    )
    got = {r.key: (r.mean, r.n) for r in DL.key_mean_stats(lines).collect()}
    assert got == {"A": (20.0, 3), "B": (92.0, 1)}


def test_means_are_exact_whatever_the_order(spark):
    values = ["0.1", "0.2", "0.3"] * 7
    lines = lines_frame(spark, {"a.csv": ["h"] + [f"x,{v},G" for v in values]})
    got = DL.key_mean_stats(lines).first()
    assert got.mean == 0.2 and got.n == 21


def test_merge_means_weights_by_count(spark):
    df = spark.createDataFrame([("g", 10.0, 3), ("g", 20.0, 1), ("z", None, 0)], "k string, mean double, n bigint")
    got = {r.k: (r.mean, r.n) for r in AG.merge_means(df, "k").collect()}
    assert got == {"g": (12.5, 4)}


def test_latest_report_wins_and_repeats_count_once(spark):
    from datetime import datetime

    t = lambda d: datetime(2026, 1, d)
    df = spark.createDataFrame(
        [
            (1, "TX", 5, t(1)), (1, "TX", 7, t(3)), (1, "TX", 7, t(3)), (1, "TX", None, t(9)),
            (2, "TX", 1, t(2)), (2, "tx", 4, t(2)), (3, "CA", None, t(1)),
        ],
        "run_id bigint, key string, n bigint, reported_at timestamp_ntz",
    )
    from linewise.plans.runs import merged_counts

    assert _counts(merged_counts(df)) == {"TX": 8, "tx": 4}


@pytest.mark.parametrize(
    "line, words, raw",
    [
        (" a  b ", ["a", "b"], ["", "a", "b"]),
        ("", [], [""]),
        ("  ", [], []),
        ("a\x0bb\x0cc\td", ["a", "b", "c", "d"], ["a", "b", "c", "d"]),
        ("a b c", ["a b", "c"], ["a b", "c"]),
    ],
)
def test_words(spark, line, words, raw):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(TX.words("line").alias("w"), TX.raw_words("line").alias("r")).first()
    assert row.w == words and row.r == raw


def test_reverse_words_and_twice(spark):
    df = spark.createDataFrame([(" Litwo  ojczyzno moja ",)], "line string")
    once = df.select(TX.reverse_words("line").alias("r"))
    assert once.first().r == "moja ojczyzno Litwo"
    assert once.select(TX.reverse_words("r")).first()[0] == "Litwo ojczyzno moja"


def test_reverse_document_keeps_line_breaks(spark):
    lines = lines_frame(spark, {"d/f.txt": ["a b", "c d"], "e/f.txt": ["a", "", "b"]})
    got = {r.path: (r.file, r.text) for r in TK.reverse_document(lines).collect()}
    assert got == {"d/f.txt": ("f.txt", "d c\nb a"), "e/f.txt": ("f.txt", "b\n\na")}


def test_reverse_lines_offsets_and_buckets(spark):
    lines = lines_frame(spark, {"x/f.txt": ["a b", "c d"], "m.txt": ["żółw\r", "b"], "_x": ["q"]})
    rows = {(r.path, r.line_no): r for r in TK.reverse_lines(lines).collect()}
    assert (rows[("x/f.txt", 1)].byte_offset, rows[("x/f.txt", 1)].reversed) == (4, "d c")
    assert rows[("m.txt", 1)].byte_offset == 9
    assert rows[("x/f.txt", 0)].bucket == 0 and rows[("m.txt", 0)].bucket == 0
    assert rows[("_x", 0)].bucket == 1


@pytest.mark.parametrize("name, bucket", [("m", 0), ("N", 1), ("1", 0), ("_", 1), ("ł", 1), ("Ż", 1), ("a", 0)])
def test_initial_bucket(spark, name, bucket):
    df = spark.createDataFrame([(name,)], "f string")
    assert df.select(TX.initial_bucket("f")).first()[0] == bucket


def test_token_offsets_count_bytes_not_separators(spark):
    lines = lines_frame(spark, {"t.txt": ["żółw a b"]})
    got = [(r.token, r.token_offset) for r in TK.token_offsets(with_line_positions(lines)).orderBy("pos").collect()]
    assert got == [("żółw", 0), ("a", 7), ("b", 8)]


def test_positions_survive_huge_seq_gaps(spark):
    # Gaps far wider than one chunk put every line in its own chunk at every level.
    seqs = [0, 1, 70000, 2**33 + 5, 2**50, 2**62]
    rows = [("f", s, "x" * (i + 1)) for i, s in enumerate(seqs)]
    df = spark.createDataFrame(rows, "path string, seq bigint, line string")
    got = [(r.line_no, r.byte_offset) for r in with_line_positions(df).orderBy("seq").collect()]
    assert got == [(0, 0), (1, 2), (2, 5), (3, 9), (4, 14), (5, 20)]


def test_java_float_text(spark):
    df = spark.createDataFrame(
        [(42.0,), (71.33333333333333,), (1e7,), (5e-4,), (-3.25,), (108898045.23868173,), (-6.5e12,)],
        "x double",
    )
    assert [r[0] for r in df.select(TX.java_float_text("x")).collect()] == [
        "42.0", "71.333336", "1.0E7", "5.0E-4", "-3.25", "1.0889805E8", "-6.5E12"
    ]


def test_csv_parse_quotes_and_reasons(spark):
    lines = lines_frame(
        spark,
        {
            "g.csv": [
                "LatD,LatM,LatS,NS,LonD,LonM,LonS,EW,City,State",
                '   41,   20,   21, "N",     90,   45,   14, "W", "Foo, Bar", IL,,',
                '   41,   20,   21, "N",     90,   45,   14, "W", "Foo", "Cnty", IL',
                '   x,   20,   21, "N",     90,   45,   14, "W", "Foo", IL',
                "  , ,",
            ]
        },
    )
    parsed = TY.parse_gazetteer(drop_first_lines(lines))
    reasons = sorted((r.seq, r.reason) for r in parsed.collect())
    assert reasons == [(13, None), (16, "field_count"), (19, "not_integer")]
    row = TY.typed_rows(parsed, TY.GAZETTEER_SCHEMA).first()
    assert (row.city, row.state, row.lat_d) == ("Foo, Bar", "IL", 41)


def test_header_check(spark):
    lines = lines_frame(spark, {"ok.csv": ['"Last name", "First name", "SSN", "Test1", "Test2", "Test3", "Test4", "Final", "Grade"'],
                                "bad.csv": ['"Last name", "First name", "SSN", "Test1", "Test2", "Test3", "Test4", "final", "Grade"']})
    got = [r.path for r in TY.header_mismatches(lines, TY.ROSTER_HEADER).collect()]
    assert got == ["bad.csv"]


def test_raw_keys_keep_their_bytes(spark):
    lines = lines_frame(spark, {"a.csv": ["h", "x, K", "y,K", 'z,"K"', ""]})
    assert _counts(DL.key_counts(lines, raw=True)) == {" K": 1, "K": 1, '"K"': 1, "": 1}


def test_raw_keys_fail_on_a_comma_only_data_line(spark):
    ok = lines_frame(spark, {"a.csv": [",,", "x,K"]})
    assert _counts(DL.key_counts(ok, raw=True)) == {"K": 1}
    bad = lines_frame(spark, {"a.csv": ["h", ",,", "x,K"]})
    with pytest.raises(Exception, match="no comma field"):
        DL.key_counts(bad, raw=True).collect()


def test_parse_delimited_with_any_schema(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("qty", T.LongType()),
                           T.StructField("price", T.DoubleType())])
    lines = lines_frame(spark, {"p.csv": ["name,qty,price", '"a, b", 3, 1.5', "c,x,2", "d,4", "e,5,oops"]})
    parsed = TY.parse_delimited(drop_first_lines(lines), schema)
    reasons = [r.reason for r in parsed.orderBy("seq").collect()]
    assert reasons == [None, "not_integer", "field_count", "not_number"]
    row = TY.typed_rows(parsed, schema).first()
    assert (row.name, row.qty, row.price) == ("a, b", 3, 1.5)


def test_global_ranks_and_running_totals(spark):
    from linewise.operators.ordering import with_ordinal, with_running_total

    rows = [(f"k{i % 7}", i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, i int, w int").repartition(5)
    ranked = sorted((r.ordinal, r.k, r.i) for r in with_ordinal(df, F.col("k"), F.col("i").desc()).collect())
    assert [o for o, _, _ in ranked] == list(range(200))
    assert [(k, i) for _, k, i in ranked] == sorted(((k, i) for k, i, _ in rows), key=lambda t: (t[0], -t[1]))
    totals = {r.i: r.start for r in with_running_total(df, "w", F.col("i")).collect()}
    running, want = 0, {}
    for k, i, w in sorted(rows, key=lambda t: t[1]):
        want[i] = running
        running += w
    assert totals == want


def test_count_by_and_merge_counts_agree(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 3)], "k string, part int")
    direct = {r.k: r.n for r in AG.count_by(df, "k").collect()}
    partial = AG.count_by(df, ["k", "part"])
    merged = {r.k: r.n for r in AG.merge_counts(partial, "k").collect()}
    assert direct == merged == {"a": 2, "b": 1, None: 1}


@pytest.mark.parametrize("text, value", [("10485760b", 10485760), ("64m", 64 << 20), ("1g", 1 << 30), ("-1", -1), ("2048", 2048)])
def test_size_settings(text, value):
    from linewise.operators.lines import size_in_bytes

    assert size_in_bytes(text) == value


def test_first_lines_without_broadcast(spark):
    lines = lines_frame(spark, {"a.csv": ["h", "x"], "b.csv": ["h", "y", "z"]})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = sorted(r.line for r in drop_first_lines(lines).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert kept == ["x", "y", "z"]


def test_upsert_is_idempotent_and_keeps_other_keys(spark, scratch):
    from linewise.plans.runs import upsert_keyed

    target = f"{scratch}/totals"
    first = spark.createDataFrame([("TX", 5), ("CA", 2)], "key string, n bigint")
    upsert_keyed(spark, target, first, "key")
    batch = spark.createDataFrame([("TX", 9), ("ny", 1)], "key string, n bigint")
    once = sorted(tuple(r) for r in upsert_keyed(spark, target, batch, "key").collect())
    twice = sorted(tuple(r) for r in upsert_keyed(spark, target, batch, "key").collect())
    assert once == twice == [("CA", 2), ("TX", 9), ("ny", 1)]


def test_means_can_fail_on_bad_measures(spark):
    good = lines_frame(spark, {"a.csv": ["Final,Grade", "x,10,A", "x,20,A"]})
    assert [(r.key, r.mean) for r in DL.key_mean_stats(good, on_error="raise").collect()] == [("A", 15.0)]
    bad = lines_frame(spark, {"a.csv": ["Final,Grade", "x,10,A", "x,n/a,A"]})
    with pytest.raises(Exception, match="no numeric measure"):
        DL.key_mean_stats(bad, on_error="raise").collect()


def test_ranking_without_broadcast_uses_salted_join(spark):
    from linewise.operators.ordering import ordinal_by_file

    rows = [("big.txt", i, i) for i in range(300)] + [("a.txt", i, i) for i in range(3)]
    positioned = spark.createDataFrame(rows, "path string, line_no bigint, byte_offset bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = ordinal_by_file(positioned, F.col("path").asc(), lines_descending=True)
        got = sorted((r.ordinal, r.path, r.line_no) for r in ranked.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = [("a.txt", n) for n in (2, 1, 0)] + [("big.txt", n) for n in range(299, -1, -1)]
    assert got == [(i, p, n) for i, (p, n) in enumerate(want)]


def test_positions_need_an_integer_seq(spark):
    df = spark.createDataFrame([("f", "1", "x")], "path string, seq string, line string")
    with pytest.raises(ValueError, match="integer"):
        with_line_positions(df)


def test_first_per_key_follows_the_order(spark):
    df = spark.createDataFrame(
        [("k", "b.csv", 1, "x"), ("k", "a.csv", 9, "y"), ("k", "a.csv", 3, None), ("j", "c.csv", 2, "z")],
        "key string, path string, seq bigint, city string",
    )
    got = sorted(tuple(r) for r in AG.first_per_key(df, "key", ["path", "seq"], ["city"]).collect())
    assert got == [("j", "c.csv", 2, "z"), ("k", "a.csv", 3, None)]
