"""Jobs over gazetteer files (``place_lines``): state codes counted by line.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs with an output step also write it under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import fields as FX
from linewise.plans import sql as SQL
from linewise.operators import aggregate as AG
from linewise.operators import delimited as DL
from linewise.operators import places as PL
from linewise.operators import typed as TY
from linewise.operators.lines import drop_first_lines
from linewise.operators.names import likely_misspelt
from linewise.operators.outlines import outlines
from linewise.session import fresh_dir, table
from linewise.sources import sinks

TABLE = "place_lines"
THRESHOLD = 5


def place_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, TABLE).select("path", "seq", "line")


def read_key_value_output(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read ``key TAB value`` output back, in written order."""
    raw = spark.read.text(path, lineSep="\n")  # a key may hold a carriage return
    return raw.select(
        F.regexp_extract("value", r"(?s)\A(.*)\t[^\t]*\z", 1).alias("key"),
        F.regexp_extract("value", r"\t([^\t]*)\z", 1).cast(value_type).alias("n"),
    )


def frequent_keys_of(lines: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Keys whose total data-line count is strictly above ``threshold``."""
    return AG.having_above(DL.key_counts(lines), "n", threshold)


def frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """State codes with more than five data lines; written as ``key TAB n``."""
    result = frequent_keys_of(place_lines(spark, folder))
    out = fresh_dir(spark, "frequent_keys")
    sinks.write_key_value(result, out, "key", "n")
    return read_key_value_output(spark, out, "bigint")


def count_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """How many state codes have more than five data lines (always one row)."""
    passing = frequent_keys_of(place_lines(spark, folder))
    return passing.agg(F.count(F.lit(1)).cast("bigint").alias("n_keys"))


def key_frequencies_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines per file and state code."""
    return DL.key_counts(place_lines(spark, folder), per_file=True)


def key_frequencies_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines per folder (the path up to its last slash) and state code.

    Per-file counts are summed per folder, so regions kept in separate
    folders can be compared without per-file detail.
    """
    per_file = DL.key_counts(place_lines(spark, folder), per_file=True)
    parent = F.regexp_extract("path", r"(?s)\A(.*)/[^/]*\z", 1)
    return per_file.groupBy(parent.alias("folder"), "key").agg(F.sum("n").cast("bigint").alias("n"))


def frequent_keys_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """File and state-code pairs with more than five data lines in that file."""
    counts = DL.key_counts(place_lines(spark, folder), per_file=True)
    return AG.having_above(counts, "n", THRESHOLD)


def keyed_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their key, the field before it (``city``), and ``_ok``,
    1 when the key is usable (not empty).

    Callers that aggregate keep ``max(_ok)`` and filter after the aggregation;
    a filter on the key itself would be pushed into the scan and evaluate the
    key expression again for every line.
    """
    key = FX.line_key("line")
    return drop_first_lines(lines).select(
        "path",
        "seq",
        key.alias("key"),
        FX.clean_field(FX.second_last_field("line")).alias("city"),
        F.coalesce(F.length(key) > 0, F.lit(False)).cast("int").alias("_ok"),
    )


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """For each state code: path, seq and city of its first data line."""
    keyed = keyed_data_lines(place_lines(spark, folder))
    first = keyed.groupBy("key").agg(
        F.min(F.struct("path", "seq", "city")).alias("_f"), F.max("_ok").alias("_ok")
    )
    return first.where(F.col("_ok") == 1).select(
        "key", F.col("_f.path").alias("path"), F.col("_f.seq").alias("seq"), F.col("_f.city").alias("city")
    )


def keys_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct state codes and data lines per file."""
    return DL.distinct_keys_per_file(place_lines(spark, folder))


def field_from_end(spark: SparkSession, folder: str) -> DataFrame:
    """Raw last and second-to-last fields of every data line."""
    lines = drop_first_lines(place_lines(spark, folder))
    f = FX.split_fields(F.col("line"))
    return (
        lines.withColumn("_f", f)
        .where(F.size("_f") > 0)
        .select(
            "path",
            "seq",
            FX.field_from_end("_f", 1).alias("last"),
            FX.field_from_end("_f", 2).alias("second"),
        )
    )


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw comma field of every line, headers included."""
    lines = place_lines(spark, folder)
    return lines.select(
        "path", "seq", F.posexplode(FX.split_fields(F.col("line"))).alias("idx", "field")
    ).withColumn("idx", F.col("idx").cast("int"))


def concat_reversed(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's state codes, last data line first, joined by spaces."""
    keyed = keyed_data_lines(place_lines(spark, folder)).where(F.col("_ok") == 1)
    return AG.ordered_join(keyed, "path", "seq", "key", sep=" ", descending=True)


def quarantine_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that do not fit the typed gazetteer schema, with the reason."""
    parsed = TY.parse_gazetteer(drop_first_lines(place_lines(spark, folder)))
    return TY.quarantined(parsed)


def typed_places(lines: DataFrame) -> DataFrame:
    """``path`` and place (see :mod:`~linewise.operators.places`) of every line that fits the gazetteer schema."""
    parsed = TY.parse_gazetteer(drop_first_lines(lines))
    return PL.located(parsed.where(F.col("reason").isNull()), "path")


def place_register(spark: SparkSession, folder: str) -> DataFrame:
    """One register of the cities of all files, with the number of positions that files give a city."""
    return PL.city_register(typed_places(place_lines(spark, folder)))


def nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other place of every place in the gazetteer, and its distance."""
    return PL.nearest_places(typed_places(place_lines(spark, folder)))


def misspelt_cities(spark: SparkSession, folder: str) -> DataFrame:
    """City names that a more frequent name of the same state differs from by one character."""
    places = typed_places(place_lines(spark, folder))
    return likely_misspelt(AG.count_by(places, ["state", "city"]), "state", "city")


def state_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """The corners of the smallest convex polygon around the places of each state, for drawing maps."""
    return outlines(PL.on_earth(typed_places(place_lines(spark, folder))), "state")


def approx_top_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` state codes with the most data lines.

    Counting keys exactly is cheaper than a sketch here: the partial
    aggregation already cuts each task's output to one row per key, and the
    top-k merge takes ``k`` rows per task.
    """
    counts = DL.key_counts(place_lines(spark, folder))
    return AG.global_top_k(counts, "key", "n", k).select(
        "rank", "key", F.col("n").cast("double").alias("n")
    )


def approx_distinct_cities(spark: SparkSession, folder: str, log_registers: int = 14) -> DataFrame:
    """Distinct city names per state code, estimated with a HyperLogLog sketch.

    Every key of the line counts is listed; a key without cities gets 0.
    """
    keyed = keyed_data_lines(place_lines(spark, folder))
    # A sketch ignores empty strings; the prefix makes an empty name count.
    names = F.hll_sketch_agg(F.concat(F.lit("="), "city"), log_registers)
    cities = keyed.groupBy("key").agg(
        F.hll_sketch_estimate(names).cast("double").alias("n_cities"),
        F.max("_ok").alias("_ok"),
    )
    return cities.where(F.col("_ok") == 1).select("key", "n_cities")


def approx_key_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state line counts; exact, hence within any absolute error bound."""
    return DL.key_counts(place_lines(spark, folder)).select(
        "key", F.col("n").cast("double").alias("n")
    )


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Gazetteer and roster files whose first line does not name the expected columns."""
    places = TY.header_mismatches(place_lines(spark, folder), TY.GAZETTEER_HEADER)
    rosters = TY.header_mismatches(
        table(spark, folder, "roster_lines").select("path", "seq", "line"), TY.ROSTER_HEADER
    )
    return places.unionByName(rosters)


def drop_header(spark: SparkSession, folder: str) -> DataFrame:
    """Gazetteer and roster lines without the first line of each file."""
    both = place_lines(spark, folder).unionByName(
        table(spark, folder, "roster_lines").select("path", "seq", "line")
    )
    return drop_first_lines(both)


# DuckDB reference SQL over the tables as views, used by the tests.

KEY_COUNTS_SQL = f"""WITH {SQL.keyed('place_lines')}
SELECT key, count(*)::BIGINT AS n FROM keyed WHERE key <> '' GROUP BY key"""

FREQUENT_KEYS_SQL = f"""WITH {SQL.keyed('place_lines')}
SELECT key, count(*)::BIGINT AS n FROM keyed WHERE key <> '' GROUP BY key HAVING count(*) > 5"""

FREQUENT_KEY_COUNT_SQL = f"""WITH {SQL.keyed('place_lines')}, c AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(*) > 5)
SELECT count(*)::BIGINT AS n_keys FROM c"""

KEY_COUNTS_BY_FILE_SQL = f"""WITH {SQL.keyed('place_lines')}
SELECT path, key, count(*)::BIGINT AS n FROM keyed WHERE key <> '' GROUP BY path, key"""

FREQUENT_KEYS_BY_FILE_SQL = f"""WITH {SQL.keyed('place_lines')}
SELECT path, key, count(*)::BIGINT AS n FROM keyed WHERE key <> ''
GROUP BY path, key HAVING count(*) > 5"""

FIRST_CITY_PER_KEY_SQL = f"""WITH {SQL.keyed('place_lines')}
SELECT key, arg_min(path, (path, seq)) AS path, arg_min(seq, (path, seq)) AS seq,
       arg_min_null({SQL.clean("f[-2]")}, (path, seq)) AS city
FROM keyed WHERE key <> '' GROUP BY key"""

KEYS_PER_FILE_SQL = f"""WITH {SQL.keyed('place_lines')}
SELECT p.path, coalesce(k.n_keys, 0)::BIGINT AS n_keys, coalesce(k.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT path FROM place_lines) p
LEFT JOIN (SELECT path, count(DISTINCT key) AS n_keys, count(*) AS n FROM keyed
           WHERE key <> '' GROUP BY path) k USING (path)"""

FIELDS_FROM_END_SQL = f"""WITH {SQL.keyed('place_lines')}
SELECT path, seq, f[-1] AS last, CASE WHEN len(f) > 1 THEN f[-2] END AS second
FROM keyed WHERE len(f) > 0"""

SPLIT_FIELDS_SQL = r"""WITH s AS (
  SELECT path, seq,
         CASE WHEN k = '' AND b <> '' THEN []::VARCHAR[] ELSE string_split(k, ',') END AS f
  FROM (SELECT path, seq, regexp_replace(line, '\r$', '') AS b,
               regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS k FROM place_lines))
SELECT path, seq, (generate_subscripts(f, 1) - 1)::INT AS idx, unnest(f) AS field FROM s"""

KEYS_LAST_LINE_FIRST_SQL = f"""WITH {SQL.keyed('place_lines')}
SELECT path, string_agg(key, ' ' ORDER BY seq DESC) AS text FROM keyed WHERE key <> '' GROUP BY path"""

DATA_LINES_SQL = """SELECT path, seq, line FROM (
  SELECT * FROM place_lines UNION ALL SELECT * FROM roster_lines)
QUALIFY seq > min(seq) OVER (PARTITION BY path)"""

HEADER_MISMATCHES_SQL = f"""WITH heads AS (
  SELECT 'place' AS kind, path, arg_min(line, seq) AS header FROM place_lines GROUP BY path
  UNION ALL
  SELECT 'roster' AS kind, path, arg_min(line, seq) AS header FROM roster_lines GROUP BY path)
SELECT path, header FROM heads
WHERE list_transform(string_split(regexp_replace(header, '\\r$', ''), ','), lambda x: {SQL.clean('x')})
   <> CASE kind WHEN 'place' THEN {TY.GAZETTEER_HEADER!r} ELSE {TY.ROSTER_HEADER!r} END"""

KEY_COUNTS_BY_FOLDER_SQL = f"""WITH {SQL.keyed('place_lines')}
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, key, count(*)::BIGINT AS n
FROM keyed WHERE key <> '' GROUP BY 1, 2"""

_PLACES = f"""{SQL.typed('place_lines', 10)}, places AS (
  SELECT path, upper(f[10]) AS state, f[9] AS city,
    CASE f[4] WHEN 'S' THEN -1 ELSE 1 END * (f[1]::BIGINT * 3600 + f[2]::BIGINT * 60 + f[3]::BIGINT) AS lat_sec,
    CASE f[8] WHEN 'W' THEN -1 ELSE 1 END * (f[5]::BIGINT * 3600 + f[6]::BIGINT * 60 + f[7]::BIGINT) AS lon_sec
  FROM typed WHERE len(list_filter(f[1:3] || f[5:7], lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) = 0)"""

CITY_REGISTER_SQL = f"""WITH {_PLACES}, counted AS (
  SELECT state, city, lat_sec, lon_sec, count(*) AS n FROM places GROUP BY ALL)
SELECT state, city, sum(n)::BIGINT AS n,
  (SELECT count(DISTINCT path) FROM places p WHERE p.state = c.state AND p.city = c.city)::BIGINT AS files,
  count(*)::BIGINT AS positions,
  arg_min(lat_sec, (-n, lat_sec, lon_sec)) AS lat_sec, arg_min(lon_sec, (-n, lat_sec, lon_sec)) AS lon_sec
FROM counted c GROUP BY state, city"""

VALID_PLACES_SQL = f"""WITH {_PLACES}
SELECT DISTINCT state, city, lat_sec, lon_sec FROM places WHERE abs(lat_sec) <= 324000 AND abs(lon_sec) <= 648000"""

MISSPELT_CITIES_SQL = f"""WITH {_PLACES}, names AS (
  SELECT state, city, count(*)::BIGINT AS n FROM places WHERE city <> '' GROUP BY ALL
), cut AS (
  SELECT state, city, n, i, left(city, i - 1) || substr(city, i + 1) AS rest
  FROM (SELECT *, unnest(range(1, length(city)::BIGINT + 1))::INT AS i FROM names)
), near AS (
  SELECT a.state, a.city, a.n, b.city AS other, b.n AS other_n FROM cut a JOIN cut b USING (state, i, rest)
  UNION ALL SELECT a.state, a.city, a.n, b.city, b.n FROM cut a JOIN names b ON a.state = b.state AND a.rest = b.city
  UNION ALL SELECT b.state, b.city, b.n, a.city, a.n FROM cut a JOIN names b ON a.state = b.state AND a.rest = b.city)
SELECT state, city, n, arg_min(other, (-other_n, other)) AS suggestion, max(other_n) AS suggestion_n
FROM near WHERE other_n > n GROUP BY state, city, n"""
