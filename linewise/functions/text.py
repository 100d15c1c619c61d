"""Column expressions for prose: words, reversal, sizes and buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace that separates words: space, tab, LF, vertical tab, form feed, CR.
# Other Unicode spaces (for example U+00A0) belong to words.
WORD_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c: Column | str) -> Column:
    """The words of a line in order; an empty or blank line gives an empty array."""
    parts = F.split(_col(c), WORD_SEPARATORS + "+", -1)
    return F.filter(parts, lambda w: w != "")


def raw_words(c: Column | str) -> Column:
    """Words as a JVM ``split("\\\\s+")`` returns them.

    Leading whitespace yields one leading empty word, trailing whitespace yields
    none, an empty line yields one empty word and a whitespace-only line none.
    """
    line = _col(c)
    kept = F.regexp_replace(line, WORD_SEPARATORS + r"+\z", "")
    parts = F.split(kept, WORD_SEPARATORS + "+", -1)
    blank = (kept == "") & (line != "")
    return F.when(blank, F.array().cast("array<string>")).otherwise(parts)


def reverse_words(c: Column | str) -> Column:
    """A line's words in reverse order, joined by single spaces."""
    return F.array_join(F.reverse(words(c)), " ")


def byte_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c)).cast("bigint")


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c)).cast("bigint")


def initial_bucket(name: Column | str, pivot: str = "M", buckets: int = 2) -> Column:
    """Bucket by initial: 0 when the upper-cased first character's code point is
    at most the pivot's, else 1, taken modulo the number of buckets.

    Digits and A-M go to 0; N-Z, '_' and non-ASCII letters go to 1.
    """
    first = F.upper(F.substring(_col(name), 1, 1))
    # ``ascii`` returns the code point of the first character, multi-byte ones included.
    code = F.ascii(first)
    side = F.when(code <= F.lit(ord(pivot)), F.lit(0)).otherwise(F.lit(1))
    return (side % F.lit(buckets)).cast("int")


def locator(file: Column | str, offset: Column | str) -> Column:
    """The ``file/byte_offset`` key of a line in written output."""
    return F.concat_ws("/", _col(file), _col(offset).cast("string"))


def locator_file(loc: Column | str) -> Column:
    """The file part of a locator: everything before its last slash."""
    return F.regexp_extract(_col(loc), r"(?s)\A(.*)/[^/]*\z", 1)


def locator_offset(loc: Column | str) -> Column:
    """The numeric offset of a locator: the digits after its last slash."""
    return F.regexp_extract(_col(loc), r"/(\d+)\z", 1).cast("bigint")


def java_float_text(c: Column | str) -> Column:
    """Render a number as a 32-bit float the way the JVM prints one.

    Shortest digits that read back as the float, at least one decimal
    (``42.0``, ``71.333336``), and scientific form outside [1e-3, 1e7)
    (``1.0E7``, ``5.0E-4``). Spark's float-to-string cast gives exactly this
    below 1e7; above it some JVMs print a digit too many, so there the
    shortest mantissa that reads back as the same float is searched among
    1 to 9 significant digits.
    """
    f = _col(c).cast("float")
    direct = f.cast("string")
    candidates = [F.format_string(f"%.{k}e", f.cast("double")) for k in range(9)]
    shortest = F.coalesce(*[F.when(x.try_cast("float") == f, x) for x in candidates])
    mantissa = F.substring_index(shortest, "e", 1)
    mantissa = F.when(F.contains(mantissa, F.lit(".")), mantissa).otherwise(
        F.concat(mantissa, F.lit(".0"))
    )
    exponent = F.substring_index(shortest, "e", -1).cast("int").cast("string")
    large = F.isnotnull(shortest) & ~F.isnan(f) & (F.abs(f) >= F.lit(1e7)) & (F.abs(f) < F.lit(float("inf")))
    return F.when(large, F.concat(mantissa, F.lit("E"), exponent)).otherwise(direct)
