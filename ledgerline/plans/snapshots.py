"""Choosing and summarising landed snapshot files.

Each landed file is a complete extract, not an increment. An arrival is
``accepted`` when it is the first arrival of its name, is valid, and its name
(which sorts by extract time) is greater than every earlier accepted name;
otherwise it is ``seen_name``, ``rejected`` or ``older``. The newest accepted
file is the one whose clean rows and summary are published.

Statuses need the arrivals in ``landed_at`` order, so they are computed by a
window over the file list (one row per arrival, not per sales row). All
per-row work (binding, conforming, de-duplication, summaries) is grouped by
file and runs as ordinary partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import SALES_COLUMNS, has_null, line_amount, round_money, total_amount
from ledgerline.operators.conform import conform_schema
from ledgerline.operators.reports import with_sale_month
from ledgerline.operators.cleaning import utc_date_sql
from ledgerline.sources.landing import (
    LANDED_FILE_STATUS_SQL,
    LANDED_ROWS_SQL,
    VALID,
    bound_rows,
    file_status,
    parse_lines,
)

ACCEPTED = "accepted"
OLDER = "older"
REJECTED = "rejected"
SEEN_NAME = "seen_name"

_ARRIVAL_STATUS_SQL = f"""
WITH chk AS ({LANDED_FILE_STATUS_SQL}),
a AS (
  SELECT f.file_id, f.file_name, f.landed_at, chk.status AS chk,
         row_number() OVER (PARTITION BY f.file_name ORDER BY f.landed_at, f.file_id) = 1 AS first
  FROM landing_files f JOIN chk USING (file_id)
),
b AS (
  SELECT *, max(CASE WHEN first AND chk = 'valid' THEN file_name END)
              OVER (ORDER BY landed_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM a
)
SELECT file_id, file_name, landed_at, first, chk,
  CASE WHEN NOT first THEN 'seen_name' WHEN chk <> 'valid' THEN 'rejected'
       WHEN prev IS NOT NULL AND file_name <= prev THEN 'older' ELSE 'accepted' END AS status
FROM b
"""

_FIRST_VALID_ROWS_SQL = f"""
SELECT r.file_id, st.file_name, r.fecha, r.region, r.producto,
  TRY_CAST(regexp_extract(r.cantidad, '^([+-]?[0-9]+)', 1) AS BIGINT) AS cantidad,
  TRY_CAST(r.precio_unitario AS DOUBLE) AS precio_unitario
FROM ({LANDED_ROWS_SQL}) r JOIN ({_ARRIVAL_STATUS_SQL}) st USING (file_id)
WHERE st.first AND st.chk = 'valid'
"""

# Reference SQL (DuckDB): status and cleaning counts of every landed arrival.
SNAPSHOT_ARRIVAL_LOG_SQL = f"""
WITH g AS (
  SELECT file_id, fecha, region, producto, cantidad, precio_unitario, count(*) AS n
  FROM ({_FIRST_VALID_ROWS_SQL}) r GROUP BY ALL
),
c AS (
  SELECT file_id, sum(n) AS rows_read, count(*) AS groups,
    count_if(fecha IS NULL OR region IS NULL OR producto IS NULL OR cantidad IS NULL
             OR precio_unitario IS NULL) AS nulls
  FROM g GROUP BY file_id
)
SELECT st.file_id, st.file_name, timezone('UTC', st.landed_at) AS landed_at, st.status,
  CAST(CASE WHEN st.status = 'accepted' THEN coalesce(c.rows_read, 0) END AS BIGINT) AS rows_read,
  CAST(CASE WHEN st.status = 'accepted' THEN coalesce(c.rows_read - c.groups, 0) END AS BIGINT) AS duplicates_removed,
  CAST(CASE WHEN st.status = 'accepted' THEN coalesce(c.nulls, 0) END AS BIGINT) AS null_rows_removed,
  CAST(CASE WHEN st.status = 'accepted' THEN coalesce(c.groups - c.nulls, 0) END AS BIGINT) AS clean_rows
FROM ({_ARRIVAL_STATUS_SQL}) st LEFT JOIN c USING (file_id)
"""

_FIRST_VALID_CLEAN_SQL = f"""
SELECT DISTINCT file_id, file_name, fecha, region, producto, cantidad, precio_unitario
FROM ({_FIRST_VALID_ROWS_SQL}) r
WHERE fecha IS NOT NULL AND region IS NOT NULL AND producto IS NOT NULL
  AND cantidad IS NOT NULL AND precio_unitario IS NOT NULL
"""

# Reference SQL (DuckDB): monthly revenue by region of every valid first arrival.
SUMMARY_PER_SNAPSHOT_SQL = f"""
SELECT file_name, region, CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes,
       round_even(sum(CAST(cantidad AS DOUBLE) * precio_unitario) * 100, 0) / 100 AS total_ventas
FROM (SELECT *, {utc_date_sql('fecha')} AS d FROM ({_FIRST_VALID_CLEAN_SQL}) c) t
GROUP BY file_name, region, anio, mes
"""

_NEWEST_FILE_SQL = f"""
SELECT file_id FROM ({_ARRIVAL_STATUS_SQL}) st WHERE status = 'accepted' ORDER BY file_name DESC LIMIT 1
"""

# Reference SQL (DuckDB): clean rows of the newest accepted snapshot file.
NEWEST_SNAPSHOT_CLEAN_ROWS_SQL = f"""
SELECT fecha, region, producto, cantidad, precio_unitario
FROM ({_FIRST_VALID_CLEAN_SQL}) c WHERE file_id IN ({_NEWEST_FILE_SQL})
"""

# Reference SQL (DuckDB): monthly revenue by region of the newest accepted snapshot file.
NEWEST_SNAPSHOT_SUMMARY_SQL = f"""
SELECT region, CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes,
       round_even(sum(CAST(cantidad AS DOUBLE) * precio_unitario) * 100, 0) / 100 AS total_ventas
FROM (SELECT *, {utc_date_sql('fecha')} AS d
      FROM ({_FIRST_VALID_CLEAN_SQL}) c WHERE file_id IN ({_NEWEST_FILE_SQL})) t
GROUP BY region, anio, mes
ORDER BY region, anio NULLS FIRST, mes NULLS FIRST
"""


# Reference SQL (DuckDB): the sales that each accepted snapshot file adds to or removes from the one before it.
SNAPSHOT_CHANGES_SQL = f"""
WITH a AS (
  SELECT file_id, file_name, row_number() OVER (ORDER BY file_name) AS n FROM ({_ARRIVAL_STATUS_SQL}) st WHERE status = 'accepted'
),
s AS (SELECT a.n, fecha, region, producto, cantidad, precio_unitario FROM ({_FIRST_VALID_CLEAN_SQL}) c JOIN a USING (file_id)),
d AS (
  (SELECT n, 'added' AS change, s.* EXCLUDE n FROM s
   EXCEPT SELECT n + 1, 'added', s.* EXCLUDE n FROM s)
  UNION ALL
  (SELECT n + 1, 'removed', s.* EXCLUDE n FROM s
   EXCEPT SELECT n, 'removed', s.* EXCLUDE n FROM s)
)
SELECT a.file_name, d.* EXCLUDE n FROM d JOIN a USING (n)
"""


def arrival_statuses(arrivals: DataFrame, order=("landed_at", "file_id")) -> DataFrame:
    """Status of every arrival from its file check and the arrivals before it.

    ``arrivals`` has ``file_id``, ``file_name``, ``landed_at`` and ``check``
    (the landing check status). An arrival is a candidate when it is the
    first of its name and valid; a candidate is accepted exactly when its
    name is greater than the names of all earlier candidates, which equals
    "greater than every earlier accepted name" because accepted names only
    grow. Arrivals are taken in ``order`` (landing time, ties broken by
    ``file_id``, by default).
    """
    by_name = Window.partitionBy("file_name").orderBy(*order)
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    first = F.row_number().over(by_name) == 1
    marked = arrivals.withColumn("_first", first).withColumn(
        "_candidate", F.col("_first") & (F.col("check") == VALID)
    )
    prev = F.max(F.when(F.col("_candidate"), F.col("file_name"))).over(before)
    return marked.withColumn("_prev", prev).withColumn(
        "status",
        F.when(~F.col("_first"), F.lit(SEEN_NAME))
        .when(F.col("check") != VALID, F.lit(REJECTED))
        .when(F.col("_prev").isNotNull() & (F.col("file_name") <= F.col("_prev")), F.lit(OLDER))
        .otherwise(F.lit(ACCEPTED)),
    ).drop("_first", "_candidate", "_prev")


def first_valid_files(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """The valid first arrival of every name (``file_id``, ``file_name``)."""
    valid = file_status(parsed, files).filter(F.col("status") == VALID).select("file_id")
    by_name = Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    return (
        files.select("file_id", "file_name", "landed_at")
        .withColumn("_r", F.row_number().over(by_name))
        .filter(F.col("_r") == 1)
        .join(valid, "file_id", "left_semi")
        .select("file_id", "file_name")
    )


def first_valid_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Conformed rows (with ``file_id`` and ``file_name``) of every valid first
    arrival of a name.

    The numbers of valid files were checked by the landing check, so the
    conversion here never fails; it must not, because Catalyst may evaluate
    predicates on converted values before the join that drops other files.
    """
    parsed = parse_lines(lines)
    rows = bound_rows(parsed).join(first_valid_files(files, parsed), "file_id", "inner")
    return conform_schema(rows, keep=("file_id", "file_name", "line_no"), strict=False)


def per_file_counts(conformed: DataFrame) -> DataFrame:
    """Run counts of every file taken alone: rows read, duplicates removed,
    null rows removed and clean rows."""
    groups = conformed.groupBy("file_id", *SALES_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_file = groups.groupBy("file_id").agg(
        F.sum("n").alias("rows_read"),
        F.count(F.lit(1)).alias("_groups"),
        F.count_if(has_null()).alias("null_rows_removed"),
    )
    return per_file.select(
        "file_id",
        F.col("rows_read").cast("bigint"),
        (F.col("rows_read") - F.col("_groups")).cast("bigint").alias("duplicates_removed"),
        F.col("null_rows_removed").cast("bigint"),
        (F.col("_groups") - F.col("null_rows_removed")).cast("bigint").alias("clean_rows"),
    )


def snapshot_file_log(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-arrival log: status and, for accepted files, their cleaning counts."""
    checked = file_status(parse_lines(lines), files).select("file_id", F.col("status").alias("check"))
    arrivals = files.select("file_id", "file_name", "landed_at").join(checked, "file_id", "left")
    statuses = arrival_statuses(arrivals)
    counts = per_file_counts(first_valid_rows(files, lines))
    accepted = F.col("status") == ACCEPTED
    return statuses.join(counts, "file_id", "left").select(
        "file_id",
        "file_name",
        "landed_at",
        "status",
        *[F.when(accepted, F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("rows_read", "duplicates_removed", "null_rows_removed", "clean_rows")],
    )


def clean_rows_per_file(conformed: DataFrame) -> DataFrame:
    """Distinct complete sales of every file, tagged with ``file_id`` and ``file_name``."""
    return conformed.filter(~has_null()).select("file_id", "file_name", *SALES_COLUMNS).distinct()


def summaries_per_file(clean: DataFrame) -> DataFrame:
    """Monthly revenue by region of every file, rounded to cents."""
    dated = with_sale_month(clean).select("file_name", "region", "anio", "mes", line_amount().alias("amount"))
    return dated.groupBy("file_name", "region", "anio", "mes").agg(round_money(total_amount("amount")).alias("total_ventas"))


def snapshot_summaries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The monthly summary of every valid first arrival, tagged with its file name."""
    return summaries_per_file(clean_rows_per_file(first_valid_rows(files, lines)))


# Reference SQL (DuckDB): the runs of successive valid extracts that report each sale.
SALE_VERSIONS_SQL = f"""
WITH e AS (
  SELECT file_name, row_number() OVER (ORDER BY file_name) AS n
  FROM ({_ARRIVAL_STATUS_SQL}) st WHERE first AND chk = 'valid'
),
s AS (
  SELECT c.*, e.n, e.n - row_number() OVER (
    PARTITION BY fecha, region, producto, cantidad, precio_unitario ORDER BY e.n) AS run
  FROM ({_FIRST_VALID_CLEAN_SQL}) c JOIN e USING (file_name)
),
r AS (
  SELECT fecha, region, producto, cantidad, precio_unitario, min(n) AS a, max(n) AS b
  FROM s GROUP BY fecha, region, producto, cantidad, precio_unitario, run
)
SELECT r.fecha, r.region, r.producto, r.cantidad, r.precio_unitario, f.file_name AS valid_from,
       t.file_name AS valid_to, CAST(b - a + 1 AS BIGINT) AS extracts
FROM r JOIN e f ON f.n = r.a LEFT JOIN e t ON t.n = r.b + 1
"""


def sales_history(files: DataFrame, lines: DataFrame) -> DataFrame:
    """From which extract to which each sale was reported.

    The extracts are the valid first arrivals in name order. Each unbroken run
    of extracts that hold a sale gives one row: ``valid_from`` is the run's
    first extract, ``valid_to`` the first one after it (null if the sale is
    still reported), ``extracts`` the run's length. The sales of extract X are
    thus the rows with ``valid_from <= X`` and ``valid_to`` null or above X.
    """
    in_order = Window.orderBy("file_name")  # over the file list, one row per extract
    extracts = first_valid_files(files, parse_lines(lines)).select(
        "file_id", F.row_number().over(in_order).alias("n"), F.lead("file_name").over(in_order).alias("next_name")
    )
    sales = clean_rows_per_file(first_valid_rows(files, lines)).join(extracts, "file_id")
    seen = F.row_number().over(Window.partitionBy(*SALES_COLUMNS).orderBy("n"))
    return sales.withColumn("run", F.col("n") - seen).groupBy(*SALES_COLUMNS, "run").agg(
        F.min("file_name").alias("valid_from"),
        F.max_by("next_name", "n").alias("valid_to"),
        F.count(F.lit(1)).alias("extracts"),
    ).drop("run")


# Reference SQL (DuckDB): what moved each monthly total from one valid extract to the next.
SUMMARY_MOVEMENTS_SQL = f"""
WITH e AS (
  SELECT file_id, file_name, row_number() OVER (ORDER BY file_name) AS n
  FROM ({_ARRIVAL_STATUS_SQL}) st WHERE first AND chk = 'valid'
),
s AS (
  SELECT e.n, fecha, region, producto, cantidad, precio_unitario, CAST(cantidad AS DOUBLE) * precio_unitario AS amount
  FROM ({_FIRST_VALID_CLEAN_SQL}) c JOIN e USING (file_id)
),
b AS (
  SELECT n, fecha, region, producto, amount, count_if(later) AS l, count_if(NOT later) AS p
  FROM (SELECT *, true AS later FROM s UNION ALL SELECT * REPLACE (n + 1 AS n), false FROM s) u
  GROUP BY n, fecha, region, producto, cantidad, precio_unitario, amount
),
k AS (
  SELECT *, bool_or(p = 0) OVER g AND bool_or(l = 0) OVER g AS correction
  FROM b WINDOW g AS (PARTITION BY n, fecha, region, producto)
),
t AS (SELECT *, {utc_date_sql('fecha')} AS d FROM k)
SELECT e.file_name, region, CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes,
  round_even(sum(p * amount) * 100, 0) / 100 AS previous_total,
  round_even(coalesce(sum(amount) FILTER (p = 0 AND NOT correction), 0) * 100, 0) / 100 AS added,
  round_even(coalesce(-sum(amount) FILTER (l = 0 AND NOT correction), 0) * 100, 0) / 100 AS cancelled,
  round_even(coalesce(sum((l - p) * amount) FILTER (correction), 0) * 100, 0) / 100 AS corrected,
  round_even(sum(l * amount) * 100, 0) / 100 AS total_ventas
FROM t JOIN e USING (n) WHERE n > 1
GROUP BY e.file_name, region, anio, mes HAVING count_if(l <> p) > 0
"""


def summary_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Why each monthly total moved from one valid extract to the next.

    A sale that only the later extract has was added, one that only the earlier
    has was cancelled. If both kinds occur for one date, region and product,
    the sales were corrected instead. So ``previous_total + added + cancelled +
    corrected`` is ``total_ventas``. Months without such sales have no row.

    Every sale looks up the extracts next to its own, and counts towards the
    comparison in which its extract is the later one and that in which it is
    the earlier.
    """
    in_order = Window.orderBy("file_name")  # over the file list, one row per extract
    extracts = first_valid_files(files, parse_lines(lines)).select(
        "file_id", F.row_number().over(in_order).alias("n"), F.lead("file_name").over(in_order).alias("next_name")
    )
    sales = clean_rows_per_file(first_valid_rows(files, lines)).join(extracts, "file_id")
    same = Window.partitionBy(*SALES_COLUMNS).orderBy("n")
    fresh = ~F.lag("n").over(same).eqNullSafe(F.col("n") - 1)
    gone = ~F.lead("n").over(same).eqNullSafe(F.col("n") + 1)
    as_later = F.when(F.col("n") > 1, F.struct(F.col("file_name").alias("name"), F.lit(1).alias("sign"), F.col("fresh").alias("changed")))
    as_earlier = F.when(F.col("next_name").isNotNull(), F.struct(F.col("next_name").alias("name"), F.lit(-1).alias("sign"), F.col("gone").alias("changed")))
    compared = sales.withColumns({"fresh": fresh, "gone": gone, "amount": line_amount()}).select(
        "fecha", "region", "producto", "amount", F.explode(F.array_compact(F.array(as_later, as_earlier))).alias("in")
    )

    def amount(when: Column) -> Column:
        return F.coalesce(total_amount(F.when(when, F.col("amount"))), F.lit(0.0))

    later, changed = F.col("in.sign") == 1, F.col("in.changed")
    products = compared.groupBy(F.col("in.name").alias("file_name"), "fecha", "region", "producto").agg(
        amount(~later).alias("previous"), amount(later).alias("total"),
        amount(later & changed).alias("fresh"), amount(~later & changed).alias("gone"),
        F.bool_or(later & changed).alias("has_fresh"), F.bool_or(~later & changed).alias("has_gone"),
    )
    correction = F.col("has_fresh") & F.col("has_gone")
    parts = {
        "previous_total": F.col("previous"),
        "added": F.when(correction, 0.0).otherwise(F.col("fresh")),
        "cancelled": F.when(correction, 0.0).otherwise(0 - F.col("gone")),
        "corrected": F.when(correction, F.col("fresh") - F.col("gone")).otherwise(0.0),
        "total_ventas": F.col("total"),
    }
    months = with_sale_month(products).groupBy("file_name", "region", "anio", "mes").agg(
        *[round_money(total_amount(part)).alias(name) for name, part in parts.items()],
        F.bool_or(F.col("has_fresh") | F.col("has_gone")).alias("moved"),
    )
    return months.filter("moved").drop("moved")


def newest_accepted(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The accepted arrival with the greatest name: zero or one row (file_id, file_name)."""
    log = snapshot_file_log(files, lines).filter(F.col("status") == ACCEPTED)
    return log.orderBy(F.desc("file_name")).limit(1).select("file_id", "file_name")


def newest_clean_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean rows of the newest accepted snapshot file (empty if there is none)."""
    chosen = newest_accepted(files, lines).select("file_id")
    rows = first_valid_rows(files, lines).join(chosen, "file_id", "left_semi")
    return clean_rows_per_file(rows).select(*SALES_COLUMNS)
