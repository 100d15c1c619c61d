"""Column expressions for comma-delimited lines.

Every function here takes and returns a ``Column`` built only from Spark's
built-in expressions, so it stays inside whole-stage code generation.

The splitting rules follow what a plain ``line.split(",")`` does on the JVM:
quotes are not special, trailing empty fields vanish, an empty line is one
empty field and a line made only of commas has no field at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a Java-style trim: every code point up to U+0020.
CONTROL_AND_SPACE = r"[\x00-\x20]"

# A decimal number with optional sign, fraction and exponent: 49, -49.50, 92.0e0, .5
DECIMAL_NUMBER = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

# Exact decimal type of one measure, so sums do not depend on row order. Its
# precision leaves room for sums (+10 digits) and one subtraction to stay exact
# within Spark's 38-digit limit; values that do not fit fall back to doubles.
EXACT_DECIMAL = "decimal(26,16)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(c: Column | str) -> Column:
    """Drop one carriage return at the very end of a line (CRLF files)."""
    c = _col(c)
    return F.when(F.endswith(c, F.lit("\r")), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_line_end(c: Column | str) -> Column:
    """A line without one final CR and then without its trailing commas."""
    return F.rtrim(strip_final_cr(c), F.lit(","))


def has_no_field(c: Column | str) -> Column:
    """True for a line of only commas (after its CR): it has no field at all.
    An empty line has one empty field."""
    body = strip_final_cr(c)
    return (body != "") & (F.rtrim(body, F.lit(",")) == "")


def split_fields(c: Column | str) -> Column:
    """Split a line at every comma, quotes ignored, after dropping a final CR.

    Trailing commas are removed first. An empty line yields one empty field;
    a line of only commas yields an empty array.
    """
    return F.when(has_no_field(c), F.array().cast("array<string>")).otherwise(
        F.split(strip_line_end(c), ",", -1)
    )


def last_field(c: Column | str) -> Column:
    """The last comma field of a line (rules of :func:`split_fields`), or null
    when the line has no field. Computed without building the field array."""
    return F.when(~has_no_field(c), F.substring_index(strip_line_end(c), ",", -1))


def second_last_field(c: Column | str) -> Column:
    """The field before the last one, or null when the line has fewer than two."""
    kept = strip_line_end(c)
    return F.when(
        F.contains(kept, F.lit(",")), F.substring_index(F.substring_index(kept, ",", -2), ",", 1)
    )


# Every character up to U+0020, the set a Java-style trim removes.
_CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def trim_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, control codes) at both ends."""
    return F.trim(_col(c), F.lit(_CONTROL_CHARS))


def unquote(c: Column | str) -> Column:
    """Strip one pair of enclosing double quotes, if the value has both.

    One reference to the input keeps the expression tree small where Spark
    evaluates it without common-subexpression elimination (a pushed filter).
    """
    return F.regexp_replace(_col(c), r'(?s)\A"(.*)"\z', "$1")


def clean_field(c: Column | str) -> Column:
    """Trim a field and strip one pair of enclosing quotes."""
    return unquote(trim_control(c))


def line_key(c: Column | str) -> Column:
    """The grouping key of a delimited line: its last field, trimmed and
    unquoted; null when the line has no field."""
    return clean_field(last_field(c))


def field_from_end(fields: Column | str, k: int = 1) -> Column:
    """The k-th field from the right (1 = last) of a field array, or null."""
    return F.try_element_at(_col(fields), F.lit(-k))


def is_decimal_number(c: Column | str) -> Column:
    """True when a (trimmed) text is a plain decimal number."""
    return F.coalesce(_col(c).rlike(DECIMAL_NUMBER), F.lit(False))


def parse_measure(c: Column | str) -> Column:
    """A trimmed field read as a double when it is a decimal number, else null."""
    text = trim_control(c)
    return F.when(is_decimal_number(text), text.try_cast("double"))


def exact_decimal(c: Column) -> Column:
    """A number or its text as an exact decimal; null if that would change its value."""
    exact = c.try_cast(EXACT_DECIMAL)
    return F.when(exact.cast("double") == c.try_cast("double"), exact)


def parse_exact_measure(c: Column | str) -> Column:
    """Like :func:`parse_measure` but as an exact decimal; null when it does not fit."""
    text = trim_control(c)
    return F.when(is_decimal_number(text), exact_decimal(text))


def base_name(c: Column | str) -> Column:
    """The part of a slash-separated path after its last slash."""
    return F.substring_index(_col(c), "/", -1)
