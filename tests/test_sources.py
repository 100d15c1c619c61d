"""Reading files back exactly: names, positions, splits; writing sorted output."""

from __future__ import annotations

import os

import pytest

from linewise.plans import files as FJ

# Made-up files for the test, with awkward names, CRLF and multi-byte text.
FILES = {
    "a/b c+d.txt": "h\nżółw a b\r\n\n  ind ented\nlast",
    "z/book.txt": "Litwo ojczyzno moja\n\tty jesteś\n",
    "y/book.txt": "Litwo ojczyzno moja\n\tty jesteś\n",
    "gaz/one.csv": "LatD,State\n1, TX\n2,\"TX\"\n3,ca,,\n",
}


def _write(root: str) -> None:
    for rel, content in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content.encode("utf-8"))


def _expected():
    rows = []
    for rel, content in FILES.items():
        raw = content.encode("utf-8")
        parts = raw.split(b"\n")
        if raw.endswith(b"\n"):
            parts = parts[:-1]
        offset = 0
        for i, p in enumerate(parts):
            line = p.decode("utf-8")
            rows.append((rel, rel.rsplit("/", 1)[-1], i, offset, line[:-1] if line.endswith("\r") else line))
            offset += len(p) + 1
    return sorted(rows)


def test_key_frequencies_job_file_to_file(spark, scratch):
    _write(os.path.join(scratch, "in"))
    out = os.path.join(scratch, "out")
    got = [tuple(r) for r in FJ.key_frequencies_job(spark, os.path.join(scratch, "in", "gaz"), out).collect()]
    assert got == [("TX", 2), ("ca", 1)]
    written = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in written)
    assert text == "TX\t2\nca\t1\n"
    with pytest.raises(Exception):
        FJ.key_frequencies_job(spark, os.path.join(scratch, "in", "gaz"), out)


def test_reversed_output_round_trip(spark, scratch):
    lines = spark.createDataFrame(
        [("b/Alpha.txt", 1, "a b"), ("b/Alpha.txt", 2, "c d"), ("n.txt", 5, "x  y")],
        "path string, seq bigint, line string",
    )
    out = os.path.join(scratch, "rev")
    rows = FJ.reverse_lines_job(spark, lines, out)
    parsed = sorted(tuple(r) for r in FJ.parse_reversed_output(spark, out).collect())
    assert parsed == sorted((r.file, r.byte_offset, r.reversed) for r in rows.collect())
    bucket0 = sorted(f for f in os.listdir(os.path.join(out, "bucket=0")) if f.startswith("part-"))
    text = "".join(open(os.path.join(out, "bucket=0", f), encoding="utf-8").read() for f in bucket0)
    assert text == "Alpha.txt/4\td c\nAlpha.txt/0\tb a\n"


def test_reversed_buckets_keep_paths_whole_and_ordered(spark, scratch):
    names = ["b.txt", "a.txt", "Z.txt", "c.txt"]
    rows = [(f"d{i % 3}/{name}", s, f"{i % 3}/{name} w{s}") for i, name in enumerate(names * 3) for s in range(5)]
    lines = spark.createDataFrame(rows, "path string, seq bigint, line string")
    out = os.path.join(scratch, "rev")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        FJ.reverse_lines_job(spark, lines, out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for bucket in ("bucket=0", "bucket=1"):
        folder = os.path.join(out, bucket)
        parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
        files_of_path: dict[str, set] = {}
        keys = []
        for part in parts:
            for line in open(os.path.join(folder, part), encoding="utf-8").read().splitlines():
                locator, reversed_text = line.split("\t", 1)
                name, offset = locator.rsplit("/", 1)
                keys.append((name.encode(), -int(offset), reversed_text.split(" ")[1]))
                files_of_path.setdefault(reversed_text.split(" ")[1], set()).add(part)
        assert keys == sorted(keys)
        assert all(len(parts_) == 1 for parts_ in files_of_path.values())


def test_read_delimited_with_a_schema(spark, scratch):
    from pyspark.sql import types as T

    # Made-up price list for the test.
    folder = os.path.join(scratch, "prices")
    os.makedirs(folder)
    with open(os.path.join(folder, "p.csv"), "w", encoding="utf-8") as out:
        out.write('name, qty, price\n"tea, green", 3, 1.5\nmilk, x, 2\nbread, , 2\njam, 1, \n')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("qty", T.IntegerType()),
                           T.StructField("price", T.DoubleType())])
    quarantine = os.path.join(scratch, "q")
    rows = FJ.read_delimited(spark, folder, schema, quarantine, empty_numbers_are_null=True)
    assert sorted(tuple(r) for r in rows.collect()) == [("bread", None, 2.0), ("tea, green", 3, 1.5)]
    bad = sorted((r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect())
    # A trailing empty field is dropped, so the last line has two fields.
    assert bad == [(2, "not_integer"), (4, "field_count")]
