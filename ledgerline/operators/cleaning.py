"""Cleaning: exact de-duplication, null removal and the counts a refresh reports.

Rows are grouped on all five sales columns (text compared exactly, numbers by
value, null equal to null). Every group-level result is built from one
``groupBy`` over those columns, which Spark runs as a partial aggregate in
each task followed by one shuffle of partial results. A group of copies that
holds a large share of all rows therefore collapses map-side and never lands
whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import SALES_COLUMNS, has_null, null_columns, sale_date

def utc_date_sql(c: str) -> str:
    """DuckDB expression for the UTC sale date of text column ``c`` (see ``sale_date``)."""
    pattern = (
        "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?"
        "(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?"
    )
    minute = f"CASE WHEN length({c}) > 10 THEN TRY_CAST(substr({c}, 12, 2) AS INT) * 60 + TRY_CAST(substr({c}, 15, 2) AS INT) ELSE 0 END"
    offset = (
        f"CASE WHEN length({c}) > 16 AND substr({c}, length({c}) - 5, 1) IN ('+', '-') THEN "
        f"(CASE WHEN substr({c}, length({c}) - 5, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(TRY_CAST(substr({c}, length({c}) - 4, 2) AS INT) * 60 + TRY_CAST(substr({c}, length({c}) - 1, 2) AS INT)) "
        f"ELSE 0 END"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, '{pattern}') THEN "
        f"CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') + to_minutes(CAST(({minute}) - ({offset}) AS BIGINT)) AS DATE) END)"
    )


# Reference SQL (DuckDB) for the conformed feed: the view ``feed_rows`` with the
# null tokens of ``ledgerline.functions.NULL_TOKENS`` turned into nulls and the
# numbers converted, failing on any other quantity or price text.
_TOKENS_SQL = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
CONFORMED_FEED_SQL = f"""
SELECT row_pos, fecha, region, producto,
  CASE WHEN cantidad IS NULL THEN NULL
       WHEN regexp_full_match(cantidad, '[+-]?[0-9]+([.]0*)?')
         THEN CAST(regexp_extract(cantidad, '^([+-]?[0-9]+)', 1) AS BIGINT)
       ELSE error('invalid number in column cantidad') END AS cantidad,
  CASE WHEN precio_unitario IS NULL THEN NULL
       WHEN regexp_full_match(precio_unitario, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(precio_unitario AS DOUBLE)
       ELSE error('invalid number in column precio_unitario') END AS precio_unitario
FROM (
  SELECT row_pos,
    CASE WHEN fecha IN ({_TOKENS_SQL}) THEN NULL ELSE fecha END AS fecha,
    CASE WHEN region IN ({_TOKENS_SQL}) THEN NULL ELSE region END AS region,
    CASE WHEN producto IN ({_TOKENS_SQL}) THEN NULL ELSE producto END AS producto,
    CASE WHEN cantidad IN ({_TOKENS_SQL}) THEN NULL ELSE cantidad END AS cantidad,
    CASE WHEN precio_unitario IN ({_TOKENS_SQL}) THEN NULL ELSE precio_unitario END AS precio_unitario
  FROM feed_rows
) raw
"""

# Reference SQL (DuckDB): the clean rows, one per distinct complete sale.
CLEAN_ROWS_SQL = f"""
SELECT DISTINCT fecha, region, producto, cantidad, precio_unitario
FROM ({CONFORMED_FEED_SQL}) c
WHERE fecha IS NOT NULL AND region IS NOT NULL AND producto IS NOT NULL
  AND cantidad IS NOT NULL AND precio_unitario IS NOT NULL
"""

_GROUPS_SQL = f"""
SELECT fecha, region, producto, cantidad, precio_unitario,
       min(row_pos) AS first_row_pos, count(*) AS copies
FROM ({CONFORMED_FEED_SQL}) c
GROUP BY ALL
"""

# Reference SQL (DuckDB): the first row of every group of equal rows.
FIRST_OF_EACH_GROUP_SQL = f"""
SELECT first_row_pos AS row_pos, fecha, region, producto, cantidad, precio_unitario
FROM ({_GROUPS_SQL}) g
"""

# Reference SQL (DuckDB): every row that is not the first of its group.
REPEATED_ROWS_SQL = f"""
SELECT c.row_pos, c.fecha, c.region, c.producto, c.cantidad, c.precio_unitario
FROM ({CONFORMED_FEED_SQL}) c
JOIN ({_GROUPS_SQL}) g
  ON c.fecha IS NOT DISTINCT FROM g.fecha AND c.region IS NOT DISTINCT FROM g.region
 AND c.producto IS NOT DISTINCT FROM g.producto AND c.cantidad IS NOT DISTINCT FROM g.cantidad
 AND c.precio_unitario IS NOT DISTINCT FROM g.precio_unitario
WHERE c.row_pos <> g.first_row_pos
"""

# Reference SQL (DuckDB): groups of two or more equal rows.
REPEAT_GROUPS_SQL = f"""
SELECT first_row_pos, copies, fecha, region, producto, cantidad, precio_unitario
FROM ({_GROUPS_SQL}) g WHERE copies >= 2
"""

# Reference SQL (DuckDB): rows without any missing sales value, repeats kept.
COMPLETE_ROWS_SQL = f"""
SELECT row_pos, fecha, region, producto, cantidad, precio_unitario
FROM ({CONFORMED_FEED_SQL}) c
WHERE fecha IS NOT NULL AND region IS NOT NULL AND producto IS NOT NULL
  AND cantidad IS NOT NULL AND precio_unitario IS NOT NULL
"""

# Reference SQL (DuckDB): one row per group holding a null, naming the null columns.
INCOMPLETE_GROUPS_SQL = f"""
SELECT first_row_pos AS row_pos, fecha, region, producto, cantidad, precio_unitario,
  list_filter([CASE WHEN fecha IS NULL THEN 'fecha' END,
               CASE WHEN region IS NULL THEN 'region' END,
               CASE WHEN producto IS NULL THEN 'producto' END,
               CASE WHEN cantidad IS NULL THEN 'cantidad' END,
               CASE WHEN precio_unitario IS NULL THEN 'precio_unitario' END], lambda x: x IS NOT NULL)
    AS null_columns
FROM ({_GROUPS_SQL}) g
WHERE fecha IS NULL OR region IS NULL OR producto IS NULL OR cantidad IS NULL
   OR precio_unitario IS NULL
"""

# Reference SQL (DuckDB): null values per required column, before any cleaning.
NULL_COUNTS_SQL = f"""
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows FROM (
  SELECT count_if(fecha IS NULL) AS fecha, count_if(region IS NULL) AS region,
         count_if(producto IS NULL) AS producto, count_if(cantidad IS NULL) AS cantidad,
         count_if(precio_unitario IS NULL) AS precio_unitario
  FROM ({CONFORMED_FEED_SQL}) c
) UNPIVOT (null_rows FOR column_name IN (fecha, region, producto, cantidad, precio_unitario))
"""


def group_rows(conformed: DataFrame, cols=SALES_COLUMNS, order_col: str = "row_pos") -> DataFrame:
    """One row per group of rows equal in ``cols``: the values, the first
    position (smallest ``order_col``) and the number of copies."""
    return conformed.groupBy(*cols).agg(
        F.min(order_col).alias("first_row_pos"),
        F.count(F.lit(1)).alias("copies"),
    )


def dedup_exact(conformed: DataFrame, cols=SALES_COLUMNS, order_col: str = "row_pos") -> DataFrame:
    """Keep the first row (smallest ``order_col``) of every group of equal rows."""
    return group_rows(conformed, cols, order_col).select(
        F.col("first_row_pos").alias(order_col), *cols
    )


def duplicate_rows(conformed: DataFrame, cols=SALES_COLUMNS, order_col: str = "row_pos") -> DataFrame:
    """Every row that exact de-duplication removes, with its position and values.

    Only groups with two or more copies can contribute, so the rows are joined
    (null-safe, on all of ``cols``) to those groups alone. A group of copies
    holding a large share of the input is one skewed key on the input's side
    only, which adaptive execution splits across tasks.
    """
    repeated = (
        group_rows(conformed, cols, order_col)
        .filter(F.col("copies") >= 2)
        .select(*[F.col(c).alias(f"_g_{c}") for c in cols], "first_row_pos")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in cols]
    return (
        conformed.join(repeated, cond, "inner")
        .filter(F.col(order_col) != F.col("first_row_pos"))
        .select(order_col, *cols)
    )


def duplicate_groups(conformed: DataFrame, cols=SALES_COLUMNS, order_col: str = "row_pos") -> DataFrame:
    """Every group of two or more equal rows, with its size and first position."""
    return (
        group_rows(conformed, cols, order_col)
        .filter(F.col("copies") >= 2)
        .select("first_row_pos", "copies", *cols)
    )


def drop_nulls(conformed: DataFrame, cols=SALES_COLUMNS) -> DataFrame:
    """Rows with no null in ``cols``; repeats are kept."""
    return conformed.filter(~has_null(cols))


def null_rows(conformed: DataFrame, cols=SALES_COLUMNS, order_col: str = "row_pos") -> DataFrame:
    """Quarantine list: one row per group holding a null, naming the null columns.

    These are the rows that cleaning removes for missing values after it has
    removed repeats. The filter runs before the aggregate, so only incomplete
    rows are shuffled.
    """
    return (
        group_rows(conformed.filter(has_null(cols)), cols, order_col)
        .select(F.col("first_row_pos").alias(order_col), *cols, null_columns(cols).alias("null_columns"))
    )


def clean_table(conformed: DataFrame, cols=SALES_COLUMNS) -> DataFrame:
    """The clean sales rows: one per distinct complete sale.

    Filtering nulls before de-duplicating gives the same rows as the
    cleaning order of the refresh (repeats first, then nulls) and shuffles fewer rows.
    """
    return conformed.filter(~has_null(cols)).select(*cols).distinct()


def run_counts(conformed: DataFrame, cols=SALES_COLUMNS) -> DataFrame:
    """The one-row count report of a refresh.

    ``rows_read`` and ``rows_inserted`` count input rows, ``duplicates_removed``
    is rows minus groups, ``null_rows_removed`` counts groups holding a null,
    ``clean_rows`` the other groups and ``summary_rows`` the distinct
    (region, year, month) keys among clean rows, which is the size of the
    monthly summary. The groups are folded into one row per summary key
    (tiny after partial aggregation) before the final single-row aggregate,
    so no distinct aggregate or cross join is needed. Empty input gives zeros.
    """
    groups = conformed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    keyed = groups.select(
        "n",
        has_null(cols).alias("incomplete"),
        "region",
        sale_date(F.col("fecha")).alias("d"),
    ).select("n", "incomplete", "region", F.year("d").alias("anio"), F.month("d").alias("mes"))
    per_key = keyed.groupBy("incomplete", "region", "anio", "mes").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups")
    )
    zero = F.lit(0).cast("bigint")
    total = per_key.agg(
        F.coalesce(F.sum("rows"), zero).alias("rows_read"),
        F.coalesce(F.sum("groups"), zero).alias("groups"),
        F.coalesce(F.sum(F.when(F.col("incomplete"), F.col("groups"))), zero).alias("null_rows_removed"),
        F.coalesce(F.sum(F.when(~F.col("incomplete"), F.col("groups"))), zero).alias("clean_rows"),
        F.count_if(~F.col("incomplete")).alias("summary_rows"),
    )
    return total.select(
        F.col("rows_read").cast("bigint").alias("rows_read"),
        F.col("rows_read").cast("bigint").alias("rows_inserted"),
        (F.col("rows_read") - F.col("groups")).cast("bigint").alias("duplicates_removed"),
        F.col("null_rows_removed").cast("bigint").alias("null_rows_removed"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        F.col("summary_rows").cast("bigint").alias("summary_rows"),
    )


# Reference SQL (DuckDB): the one-row count report of a refresh.
REFRESH_COUNTS_SQL = f"""
WITH g AS (
  SELECT fecha, region, producto, cantidad, precio_unitario, count(*) AS n,
    (fecha IS NULL OR region IS NULL OR producto IS NULL OR cantidad IS NULL
     OR precio_unitario IS NULL) AS incomplete
  FROM ({CONFORMED_FEED_SQL}) c GROUP BY fecha, region, producto, cantidad, precio_unitario
),
s AS (
  SELECT count(*) AS summary_rows FROM (
    SELECT DISTINCT region, year(d) AS anio, month(d) AS mes
    FROM (SELECT region, {utc_date_sql("fecha")} AS d FROM g WHERE NOT incomplete) x) y
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_read, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_inserted,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicates_removed,
  CAST(count_if(incomplete) AS BIGINT) AS null_rows_removed,
  CAST(count_if(NOT incomplete) AS BIGINT) AS clean_rows,
  CAST((SELECT summary_rows FROM s) AS BIGINT) AS summary_rows
FROM g
"""
