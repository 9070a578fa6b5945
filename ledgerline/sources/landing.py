"""Landed snapshot files, held as a table of physical lines.

A landed file is its lines in ``line_no`` order, line 0 being the header.
Lines are split into fields with Spark's regular-expression functions, so
parsing stays inside generated code. Removing copied lines spreads them over
all tasks, whatever file they belong to. The headers, one row per file, are
then joined to them; adaptive execution broadcasts the headers if they turn
out small and splits large files otherwise, so no task has to hold a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    NULL_TOKENS,
    SALES_COLUMNS,
    nullify_tokens,
    price_is_valid,
    quantity_is_valid,
)

# One field per match, each preceded by a comma (one is prepended to the
# line): a double-quoted field with doubled quotes inside, and any text that
# follows its closing quote, or unquoted text.
# Possessive quantifiers keep long fields from deep regex backtracking.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

# File statuses, in the order they are checked.
BAD_HEADER = "bad_header"
BAD_FIELD_COUNT = "bad_field_count"
BAD_NUMBER = "bad_number"
VALID = "valid"

# Reference SQL (DuckDB) for one status row per landed file.
_FIELDS_SQL = """
list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
  lambda f: CASE WHEN regexp_matches(f, '^"([^"]|"")*"')
                 THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(f, '^"(?:[^"]|"")*"(.*)$', 1)
                 ELSE f END)
"""
_BOUND_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT file_id, line_no, text FROM landing_lines),
p AS (SELECT file_id, line_no, text, {_FIELDS_SQL} AS fields FROM l),
h AS (SELECT file_id, fields AS header FROM p WHERE line_no = 0)
SELECT p.file_id, p.line_no, len(p.fields) AS n_fields, len(h.header) AS n_header,
  CASE WHEN p.fields[list_position(h.header, 'fecha')] IN (TOKENS) THEN NULL
       ELSE p.fields[list_position(h.header, 'fecha')] END AS fecha,
  CASE WHEN p.fields[list_position(h.header, 'region')] IN (TOKENS) THEN NULL
       ELSE p.fields[list_position(h.header, 'region')] END AS region,
  CASE WHEN p.fields[list_position(h.header, 'producto')] IN (TOKENS) THEN NULL
       ELSE p.fields[list_position(h.header, 'producto')] END AS producto,
  CASE WHEN p.fields[list_position(h.header, 'cantidad')] IN (TOKENS) THEN NULL
       ELSE p.fields[list_position(h.header, 'cantidad')] END AS cantidad,
  CASE WHEN p.fields[list_position(h.header, 'precio_unitario')] IN (TOKENS) THEN NULL
       ELSE p.fields[list_position(h.header, 'precio_unitario')] END AS precio_unitario
FROM p LEFT JOIN h USING (file_id)
WHERE p.line_no >= 1 AND p.text <> ''
""".replace(
    "TOKENS",
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'",
)

LANDED_FILE_STATUS_SQL = f"""
WITH l AS (SELECT DISTINCT file_id, line_no, text FROM landing_lines),
h AS (SELECT file_id, {_FIELDS_SQL} AS header FROM l WHERE line_no = 0),
b AS ({_BOUND_LINES_SQL}),
s AS (
  SELECT file_id, count(*) AS data_lines,
    count_if(n_fields <> n_header) AS bad_fields,
    count_if((cantidad IS NOT NULL AND NOT (regexp_full_match(cantidad, '[+-]?[0-9]+([.]0*)?')
                AND TRY_CAST(regexp_extract(cantidad, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))
          OR (precio_unitario IS NOT NULL
              AND NOT regexp_full_match(precio_unitario, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) AS bad_numbers
  FROM b GROUP BY file_id
)
SELECT f.file_id, f.file_name,
  CASE WHEN h.header IS NULL OR NOT (list_contains(h.header, 'fecha') AND list_contains(h.header, 'region')
            AND list_contains(h.header, 'producto') AND list_contains(h.header, 'cantidad')
            AND list_contains(h.header, 'precio_unitario')) THEN 'bad_header'
       WHEN coalesce(s.bad_fields, 0) > 0 THEN 'bad_field_count'
       WHEN coalesce(s.bad_numbers, 0) > 0 THEN 'bad_number'
       ELSE 'valid' END AS status,
  CAST(coalesce(s.data_lines, 0) AS BIGINT) AS data_lines
FROM landing_files f LEFT JOIN h USING (file_id) LEFT JOIN s USING (file_id)
"""

# Reference SQL (DuckDB): the text rows of every file with a usable header and field counts.
LANDED_ROWS_SQL = f"""
SELECT b.file_id, CAST(b.line_no AS INTEGER) AS line_no, b.fecha, b.region, b.producto,
       b.cantidad, b.precio_unitario
FROM ({_BOUND_LINES_SQL}) b JOIN ({LANDED_FILE_STATUS_SQL}) s USING (file_id)
WHERE s.status NOT IN ('bad_header', 'bad_field_count')
"""


def split_csv_line(text: Column) -> Column:
    """The fields of one CSV line as an array of text, quotes removed.

    A field enclosed in double quotes may hold commas, and a doubled quote
    inside it is one quote. An empty line gives one empty field.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        whole = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'
        inner = F.replace(F.regexp_extract(f, whole, 1), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"') & f.rlike(whole), F.concat(inner, F.regexp_extract(f, whole, 2))).otherwise(f)

    return F.transform(fields, unquote)


def parse_lines(lines: DataFrame, copies: bool = True) -> DataFrame:
    """Lines with their fields and their file's header fields.

    Exact copies of a row count once; ``copies=False`` tells that there are
    none, which spares a shuffle. A file without a line 0 has a null header.
    """
    first_lines = lines.filter(F.col("line_no") == 0).groupBy("file_id").agg(F.min("text").alias("first_line"))
    headers = first_lines.select("file_id", split_csv_line(F.col("first_line")).alias("header"))
    own = lines.select("file_id", "line_no", "text")
    return (own.distinct() if copies else own).withColumn("fields", split_csv_line(F.col("text"))).join(headers, "file_id", "left")


def _bound(parsed: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Non-empty data lines with the sales fields bound to the header by name."""
    data = parsed.filter((F.col("line_no") >= 1) & (F.col("text") != ""))

    def field(name: str) -> Column:
        return nullify_tokens(F.get(F.col("fields"), F.array_position(F.col("header"), name) - 1), tokens)

    return data.select(
        "file_id",
        "line_no",
        F.size("fields").alias("_n_fields"),
        F.size("header").alias("_n_header"),
        *[field(c).alias(c) for c in SALES_COLUMNS],
    )


def _status(parsed: DataFrame, files: DataFrame) -> DataFrame:
    header_ok = F.lit(True)
    for c in SALES_COLUMNS:
        header_ok = header_ok & F.coalesce(F.array_contains(F.col("header"), c), F.lit(False))
    data = (F.col("line_no") >= 1) & (F.col("text") != "")
    n_fields, n_header = F.size("fields"), F.size("header")
    bound = {c: nullify_tokens(F.get(F.col("fields"), F.array_position(F.col("header"), c) - 1)) for c in ("cantidad", "precio_unitario")}
    bad_number = (bound["cantidad"].isNotNull() & ~quantity_is_valid(bound["cantidad"])) | (
        bound["precio_unitario"].isNotNull() & ~price_is_valid(bound["precio_unitario"])
    )
    per_file = parsed.groupBy("file_id").agg(
        F.count_if(data).alias("data_lines"),
        F.bool_and(header_ok).alias("_header_ok"),
        F.count_if(data & (n_fields != n_header)).alias("_bad_fields"),
        F.count_if(data & bad_number).alias("_bad_numbers"),
    )
    return files.select("file_id", "file_name").join(per_file, "file_id", "left").select(
        "file_id",
        "file_name",
        F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), F.lit(BAD_HEADER))
        .when(F.col("_bad_fields") > 0, F.lit(BAD_FIELD_COUNT))
        .when(F.col("_bad_numbers") > 0, F.lit(BAD_NUMBER))
        .otherwise(F.lit(VALID))
        .alias("status"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
    )


def file_status(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """``landing_file_check`` over lines already split by ``parse_lines``."""
    return _status(parsed, files)


def bound_rows(parsed: DataFrame) -> DataFrame:
    """Non-empty data lines of parsed files, sales fields bound by header name."""
    return _bound(parsed).select("file_id", F.col("line_no").cast("int").alias("line_no"), *SALES_COLUMNS)


def landing_file_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One status row per landed file: ``bad_header`` when the header lacks a
    required column, else ``bad_field_count`` when a non-empty line has a
    different number of fields than the header, else ``bad_number`` when a
    quantity or price would not convert, else ``valid``; with the number of
    non-empty data lines."""
    return _status(parse_lines(lines), files)


def quarantine_files(checked: DataFrame, lines: DataFrame, folder: str) -> None:
    """Copy the lines of every file that isn't valid to ``folder``, in one subfolder per status.

    ``checked`` is the result of ``landing_file_check``.
    """
    invalid = checked.filter(F.col("status") != VALID).select("file_id", "file_name", "status")
    lines.select("file_id", "line_no", "text").distinct().join(invalid, "file_id").write.partitionBy("status").parquet(folder)


def landing_rows(files: DataFrame, lines: DataFrame, statuses=None) -> DataFrame:
    """Text rows of landed files, bound to each file's header by name.

    By default every file whose header and field counts are usable is read
    (including files with bad numbers); pass ``statuses`` to choose. Null
    tokens become null; nothing else changes.
    """
    parsed = parse_lines(lines)
    wanted = statuses or (VALID, BAD_NUMBER)
    keep = _status(parsed, files).filter(F.col("status").isin(*wanted)).select("file_id")
    return bound_rows(parsed).join(keep, "file_id", "left_semi")
