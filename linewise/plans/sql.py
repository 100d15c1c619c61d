"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

The tables are registered as views under their own names. Each piece is a
``WITH`` clause body; the query constants beside each job append their
``SELECT``.
"""

from __future__ import annotations

# Word characters: anything but space, tab, LF, vertical tab, form feed, CR.
WORDS = r"regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')"

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_UNQUOTE = r"""regexp_replace({x}, '^"(.*)"$', '\1')"""


def clean(x: str) -> str:
    """Trim characters up to U+0020, then strip one pair of enclosing quotes."""
    return _UNQUOTE.format(x=_TRIM.format(x=x))


def trimmed(x: str) -> str:
    return _TRIM.format(x=x)


NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def keyed(table: str) -> str:
    """CTEs ``data`` (all lines but each file's first) and ``keyed`` (key, measure)."""
    return f"""
data AS (
  SELECT path, seq, line FROM {table}
  QUALIFY seq > min(seq) OVER (PARTITION BY path)
), split AS (
  SELECT path, seq, line,
         CASE WHEN k = '' AND b <> '' THEN []::VARCHAR[] ELSE string_split(k, ',') END AS f
  FROM (SELECT path, seq, line, regexp_replace(line, '\\r$', '') AS b,
               regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', '') AS k FROM data)
), keyed AS (
  SELECT path, seq, line, f, {clean('f[-1]')} AS key, {trimmed('f[-2]')} AS m,
         CASE WHEN regexp_full_match(coalesce({trimmed('f[-2]')}, ''), {NUMBER})
              THEN {trimmed('f[-2]')} END AS measure
  FROM split
)"""


def typed(table: str, width: int) -> str:
    """CTE ``typed``: data lines with ``width`` CSV fields ``f``, quotes respected."""
    field = r''',[\x00-\x20]*("[^"]*(?:""[^"]*)*"|[^,"]*[^,"\x00-\x20]|)[\x00-\x20]*'''
    return f"""
typed AS (
  SELECT path, seq, list_transform(regexp_extract_all(',' || body, '{field}', 1),
    lambda x: CASE WHEN regexp_full_match(x, '"(?s:.*)"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM (SELECT path, seq, regexp_replace(line, '[\\x00-\\x20,]+$', '') AS body FROM {table}
        QUALIFY seq > min(seq) OVER (PARTITION BY path))
  WHERE body <> '' AND len(f) = {width}
)"""


def positioned(table: str) -> str:
    """CTE ``pos``: every line with ``line_no`` and ``byte_offset`` in its file."""
    return f"""
pos AS (
  SELECT path, seq, line,
         (row_number() OVER w - 1)::BIGINT AS line_no,
         (coalesce(sum(strlen(line) + 1) OVER w, 0) - strlen(line) - 1)::BIGINT AS byte_offset
  FROM {table}
  WINDOW w AS (PARTITION BY path ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def base(x: str) -> str:
    return f"regexp_extract({x}, '[^/]*$')"


def exact_mean(x: str) -> str:
    """Exact mean of numeric text: decimal sum, one division as doubles."""
    return f"(sum(TRY_CAST(TRY_CAST({x} AS DOUBLE) AS DECIMAL(26,10)))::DOUBLE / count({x}))"


def latest(table: str, key: str, value: str) -> str:
    """CTE ``kept``: per (run_id, key) the newest report with a value."""
    return f"""
kept AS (
  SELECT DISTINCT * FROM {table} WHERE {value} IS NOT NULL
  QUALIFY reported_at = max(reported_at) OVER (PARTITION BY run_id, {key})
)"""
