"""Typed parsing of delimited lines into fixed schemas, with quarantine.

The CSV rules: comma-separated fields; a field in double quotes may hold
commas (a doubled quote inside stands for one); characters up to U+0020
around fields and one final CR are ignored; trailing empty fields are
dropped. A line with no field left is blank. Parsing is a chain of built-in
regular-expression functions, evaluated inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions.fields import CONTROL_AND_SPACE, DECIMAL_NUMBER, strip_final_cr
from linewise.operators.lines import drop_first_lines

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("lat_d", T.IntegerType()),
        T.StructField("lat_m", T.IntegerType()),
        T.StructField("lat_s", T.IntegerType()),
        T.StructField("ns", T.StringType()),
        T.StructField("lon_d", T.IntegerType()),
        T.StructField("lon_m", T.IntegerType()),
        T.StructField("lon_s", T.IntegerType()),
        T.StructField("ew", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("ssn", T.StringType()),
        T.StructField("test1", T.DoubleType()),
        T.StructField("test2", T.DoubleType()),
        T.StructField("test3", T.DoubleType()),
        T.StructField("test4", T.DoubleType()),
        T.StructField("final", T.DoubleType()),
        T.StructField("grade", T.StringType()),
    ]
)

# Column names a file's first line should carry, in order.
GAZETTEER_HEADER = ["LatD", "LatM", "LatS", "NS", "LonD", "LonM", "LonS", "EW", "City", "State"]
ROSTER_HEADER = ["Last name", "First name", "SSN", "Test1", "Test2", "Test3", "Test4", "Final", "Grade"]

_WS = CONTROL_AND_SPACE
# One CSV field after its comma: a quoted value (with "" for a quote) or any
# text up to the next comma, with the surrounding spaces and control
# characters left out. Lines get a leading comma, so every match consumes
# one character at least and an empty first field cannot hide the next.
_FIELD = rf',{_WS}*("[^"]*+(?:""[^"]*+)*+"|[^,]*?){_WS}*(?=,|\z)'
_INTEGER = r"\A[+-]?\d+\z"
# Characters dropped from the end of a line: spaces, control codes and the
# commas of trailing empty fields.
_TRAILING = "".join(chr(i) for i in range(0x21)) + ","


def csv_fields(line: Column | str) -> Column:
    """CSV fields of a line, trimmed and unquoted; empty array for a blank line."""
    c = F.col(line) if isinstance(line, str) else line
    body = F.rtrim(strip_final_cr(c), F.lit(_TRAILING))
    raw = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'(?s)\A".*"\z'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(body == "", F.array().cast("array<string>")).otherwise(unquoted)


_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.DoubleType, T.FloatType, T.DecimalType)


def _fits(field: Column, data_type: T.DataType, empty_is_null: bool) -> Column:
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        ok = field.rlike(_INTEGER) & field.try_cast(data_type).isNotNull()
    else:
        ok = field.rlike(DECIMAL_NUMBER)
    return (field == "") | ok if empty_is_null else ok


def _value(field: Column, data_type: T.DataType, empty_is_null: bool) -> Column:
    cast = field.try_cast(data_type)
    return F.when(field != "", cast) if empty_is_null else cast


def parse_delimited(
    data_lines: DataFrame, schema: T.StructType, empty_numbers_are_null: bool = False
) -> DataFrame:
    """Parse data lines into ``schema``'s fields plus a ``reason`` (null when
    the line fits). Blank lines are dropped; ``path``, ``seq`` and ``line`` stay.

    A line fits when it has exactly one field per column and every numeric
    field is a number: an integer for integer columns, a decimal number
    (optional sign, fraction, exponent) for the others. With
    ``empty_numbers_are_null`` an empty numeric field is a null instead.
    Otherwise the reason is ``field_count``, then ``not_integer`` or
    ``not_number`` for the first column type that fails.
    """
    f = F.col("_f")
    int_ok, num_ok = F.lit(True), F.lit(True)
    cols = []
    for i, field in enumerate(schema.fields):
        dt = field.dataType
        if isinstance(dt, _NUMERIC):
            ok = _fits(f[i], dt, empty_numbers_are_null)
            if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType)):
                int_ok = int_ok & ok
            else:
                num_ok = num_ok & ok
            value = _value(f[i], dt, empty_numbers_are_null)
        else:
            value = f[i]
        cols.append((field.name, value))
    reason = (
        F.when(F.size(f) != len(schema.fields), F.lit("field_count"))
        .when(~int_ok, F.lit("not_integer"))
        .when(~num_ok, F.lit("not_number"))
    )
    return (
        data_lines.withColumn("_f", csv_fields("line"))
        .where(F.size("_f") > 0)
        .select(
            "path",
            "seq",
            "line",
            *[F.when(reason.isNull(), v).alias(n) for n, v in cols],
            reason.alias("reason"),
        )
    )


def parse_gazetteer(data_lines: DataFrame) -> DataFrame:
    """Gazetteer layout: ten fields, the six degree/minute/second fields integers."""
    return parse_delimited(data_lines, GAZETTEER_SCHEMA)


def parse_roster(data_lines: DataFrame) -> DataFrame:
    """Roster layout: nine fields, the five scores numbers or empty (null)."""
    return parse_delimited(data_lines, ROSTER_SCHEMA, empty_numbers_are_null=True)


def typed_rows(parsed: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows that fit, cast to ``schema``."""
    return parsed.where(F.col("reason").isNull()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """``path, seq, line, reason`` of the lines that do not fit."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "seq", "line", "reason")


def gazetteer_table(lines: DataFrame) -> DataFrame:
    """Typed gazetteer rows of a lines frame, first line of each file skipped."""
    return typed_rows(parse_gazetteer(drop_first_lines(lines)), GAZETTEER_SCHEMA)


def roster_table(lines: DataFrame) -> DataFrame:
    """Typed roster rows of a lines frame, first line of each file skipped."""
    return typed_rows(parse_roster(drop_first_lines(lines)), ROSTER_SCHEMA)


def header_mismatches(lines: DataFrame, expected: list[str]) -> DataFrame:
    """``path, header`` of files whose first line does not name ``expected``.

    The first line is split at every comma (quotes not special), each name
    trimmed and unquoted, and compared exactly, in order.
    """
    first = lines.groupBy("path").agg(F.min(F.struct("seq", "line")).alias("_h"))
    names = F.transform(
        F.split(strip_final_cr(F.col("_h.line")), ",", -1),
        lambda x: F.regexp_replace(
            F.regexp_replace(x, rf"\A{_WS}+|{_WS}+\z", ""), r'(?s)\A"(.*)"\z', "$1"
        ),
    )
    want = F.array(*[F.lit(n) for n in expected])
    return first.where(~(names == want)).select("path", F.col("_h.line").alias("header"))
