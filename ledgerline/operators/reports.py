"""Reports over clean sales rows: the monthly summary, totals, averages and top-k.

All aggregates are plain ``groupBy`` aggregates (partial aggregation in each
task, then one shuffle of partial results), so a product or region that holds
a large share of the rows is reduced map-side. Per-group top-k reports use
``row_number() <= k`` over a window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle: each task forwards at most k rows per
group, so even a very large group never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import line_amount, mean_amount, round_money, sale_date, total_amount
from ledgerline.operators.cleaning import CLEAN_ROWS_SQL, CONFORMED_FEED_SQL, utc_date_sql


_DATED_CLEAN_SQL = f"""
SELECT *, CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes,
       CAST(cantidad AS DOUBLE) * precio_unitario AS venta_total
FROM (SELECT *, {utc_date_sql('fecha')} AS d FROM ({CLEAN_ROWS_SQL}) c) t
"""

# Reference SQL (DuckDB): year and month of every distinct sale date text.
SALE_DATE_PARTS_SQL = f"""
SELECT fecha, CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes
FROM (SELECT fecha, {utc_date_sql('fecha')} AS d
      FROM (SELECT DISTINCT fecha FROM ({CONFORMED_FEED_SQL}) c WHERE fecha IS NOT NULL) f) t
"""

# Reference SQL (DuckDB): amount of every input line.
LINE_AMOUNTS_SQL = f"""
SELECT row_pos, CAST(cantidad AS DOUBLE) * precio_unitario AS venta_total
FROM ({CONFORMED_FEED_SQL}) c
"""

# Reference SQL (DuckDB): monthly revenue by region, rounded to cents, ordered.
MONTHLY_REVENUE_SQL = f"""
SELECT region, anio, mes, round_even(sum(venta_total) * 100, 0) / 100 AS total_ventas
FROM ({_DATED_CLEAN_SQL}) t
GROUP BY region, anio, mes
ORDER BY region, anio NULLS FIRST, mes NULLS FIRST
"""

# Reference SQL (DuckDB): sales, units and revenue per product, largest revenue first.
PRODUCT_REVENUE_SQL = f"""
SELECT producto, count(*) AS transacciones, CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas,
       sum(venta_total) AS total_ventas
FROM ({_DATED_CLEAN_SQL}) t
GROUP BY producto ORDER BY total_ventas DESC, producto
"""

# Reference SQL (DuckDB): mean sale amount per region.
REGION_MEAN_SALE_SQL = f"""
SELECT region, avg(venta_total) AS promedio_venta FROM ({_DATED_CLEAN_SQL}) t GROUP BY region
"""

# Reference SQL (DuckDB): sales, units and revenue per region and product.
REGION_PRODUCT_REVENUE_SQL = f"""
SELECT region, producto, count(*) AS transacciones, CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas,
       sum(venta_total) AS total_ventas
FROM ({_DATED_CLEAN_SQL}) t GROUP BY region, producto
"""

# Reference SQL (DuckDB): sales, units and revenue per product and month.
MONTHLY_PRODUCT_REVENUE_SQL = f"""
SELECT producto, anio, mes, count(*) AS transacciones, CAST(sum(cantidad) AS BIGINT) AS unidades_vendidas,
       sum(venta_total) AS total_ventas
FROM ({_DATED_CLEAN_SQL}) t GROUP BY producto, anio, mes
"""

# Reference SQL (DuckDB): mean sale amount per region and month.
MONTHLY_REGION_MEAN_SALE_SQL = f"""
SELECT region, anio, mes, avg(venta_total) AS promedio_venta
FROM ({_DATED_CLEAN_SQL}) t GROUP BY region, anio, mes
"""

# Reference SQL (DuckDB): the ten largest sales, ties broken by date, region, product.
LARGEST_SALES_SQL = f"""
SELECT fecha, region, producto, venta_total FROM ({_DATED_CLEAN_SQL}) t
ORDER BY venta_total DESC, fecha, region, producto LIMIT 10
"""

# Reference SQL (DuckDB): the ten largest sales of each region, ranked.
LARGEST_SALES_PER_REGION_SQL = f"""
SELECT region, CAST(rnk AS INTEGER) AS rank, fecha, producto, venta_total FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY venta_total DESC, fecha, producto) AS rnk
  FROM ({_DATED_CLEAN_SQL}) t
) r WHERE rnk <= 10
"""

# Reference SQL (DuckDB): the ten products with most revenue in each month, ranked.
MONTHLY_LEADING_PRODUCTS_SQL = f"""
SELECT anio, mes, CAST(rnk AS INTEGER) AS rank, producto, total_ventas FROM (
  SELECT *, row_number() OVER (PARTITION BY anio, mes ORDER BY total_ventas DESC, producto) AS rnk
  FROM (SELECT anio, mes, producto, sum(venta_total) AS total_ventas
        FROM ({_DATED_CLEAN_SQL}) t GROUP BY anio, mes, producto) p
) r WHERE rnk <= 10
"""

# Reference SQL (DuckDB): clean rows whose date text gives no year and month.
UNDATED_CLEAN_ROWS_SQL = f"""
SELECT fecha, region, producto, cantidad, precio_unitario FROM ({_DATED_CLEAN_SQL}) t WHERE d IS NULL
"""


def with_sale_month(df: DataFrame, fecha: str = "fecha") -> DataFrame:
    """Add ``anio`` and ``mes`` (UTC year and month of the date text, or null)."""
    return (
        df.withColumn("_d", sale_date(F.col(fecha)))
        .withColumn("anio", F.year("_d"))
        .withColumn("mes", F.month("_d"))
        .drop("_d")
    )


def date_parts(conformed: DataFrame, fecha: str = "fecha") -> DataFrame:
    """Year and month of every distinct non-null date text.

    De-duplicating the texts first means each distinct text is parsed once.
    """
    texts = conformed.select(fecha).filter(F.col(fecha).isNotNull()).distinct()
    return with_sale_month(texts, fecha).select(fecha, "anio", "mes")


def line_amounts(conformed: DataFrame, key: str = "row_pos") -> DataFrame:
    """Amount of every row: quantity times unit price, unrounded; null if either is null."""
    return conformed.select(key, line_amount().alias("venta_total"))


def sort_rows(df: DataFrame, *keys) -> DataFrame:
    """Total order by ``keys``: ascending text in code-point order, nulls first,
    or any ``Column`` sort expression such as ``F.desc(...)``."""
    return df.orderBy(*keys)


def monthly_summary(clean: DataFrame, day: Column | None = None) -> DataFrame:
    """Monthly revenue by region: one row per region, year and month with sales.

    Sales whose date gives no year and month form a group with null ``anio``
    and ``mes`` in their region. The sum is rounded to cents once, after
    summing, with halves to even; rows are ordered by region, year, month.
    ``day`` is the day of sale, if it is known other than from the text ``fecha``.
    """
    day = sale_date("fecha") if day is None else day
    dated = clean.select("region", F.year(day).alias("anio"), F.month(day).alias("mes"), line_amount().alias("amount"))
    summary = dated.groupBy("region", "anio", "mes").agg(round_money(total_amount("amount")).alias("total_ventas"))
    return sort_rows(summary, "region", "anio", "mes")


def product_totals(clean: DataFrame) -> DataFrame:
    """Per product: sales, units and revenue (unrounded), highest revenue first,
    ties by product name."""
    totals = clean.groupBy("producto").agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.sum("cantidad").cast("bigint").alias("unidades_vendidas"),
        total_amount(line_amount()).alias("total_ventas"),
    )
    return sort_rows(totals, F.desc("total_ventas"), "producto")


def region_average(clean: DataFrame) -> DataFrame:
    """Per region: mean amount of a sale, each sale counting once."""
    return clean.groupBy("region").agg(mean_amount(line_amount()).alias("promedio_venta"))


def region_product_totals(clean: DataFrame) -> DataFrame:
    """Per region and product: sales, units and revenue, unrounded."""
    return clean.groupBy("region", "producto").agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.sum("cantidad").cast("bigint").alias("unidades_vendidas"),
        total_amount(line_amount()).alias("total_ventas"),
    )


def monthly_product_totals(clean: DataFrame) -> DataFrame:
    """Per product and month: sales, units and revenue, unrounded."""
    return with_sale_month(clean).groupBy("producto", "anio", "mes").agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.sum("cantidad").cast("bigint").alias("unidades_vendidas"),
        total_amount(line_amount()).alias("total_ventas"),
    )


def monthly_region_average(clean: DataFrame) -> DataFrame:
    """Per region and month: mean amount of a sale."""
    return with_sale_month(clean).groupBy("region", "anio", "mes").agg(
        mean_amount(line_amount()).alias("promedio_venta")
    )


def top_sales(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest single sales, ties broken by date, region and product.

    Planned as ``TakeOrderedAndProject``: every task keeps its own top ``k``
    and only those rows are merged.
    """
    amounts = clean.select("fecha", "region", "producto", line_amount().alias("venta_total"))
    return sort_rows(amounts, F.desc("venta_total"), "fecha", "region", "producto").limit(k)


#: Parts of a region that are ranked separately.
REGION_PARTS = 256


def top_sales_per_region(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest sales of every region, ranked from 1.

    There are few regions, so each is first ranked in ``REGION_PARTS`` parts
    and only the parts' largest sales meet in the region's own task.
    """
    amounts = clean.select("region", "fecha", "producto", line_amount().alias("venta_total"))
    order = [F.desc("venta_total"), "fecha", "producto"]
    part = F.pmod(F.xxhash64("fecha", "producto", "venta_total"), F.lit(REGION_PARTS))
    in_part = F.row_number().over(Window.partitionBy("region", "part").orderBy(*order))
    largest = amounts.withColumn("part", part).withColumn("rank", in_part).filter(F.col("rank") <= k).drop("part", "rank")
    w = Window.partitionBy("region").orderBy(*order)
    return (
        largest.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("region", "rank", "fecha", "producto", "venta_total")
    )


def top_products_per_month(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue in every month, ranked from 1.

    Revenue is first summed per month and product (partial aggregation), so
    the window only sees one row per product and month.
    """
    per_product = with_sale_month(clean).groupBy("anio", "mes", "producto").agg(
        total_amount(line_amount()).alias("total_ventas")
    )
    w = Window.partitionBy("anio", "mes").orderBy(F.desc("total_ventas"), "producto")
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("anio", "mes", "rank", "producto", "total_ventas")
    )


def preview_rows(clean: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """A few rows to look at; which rows is free unless ``order_by`` is given."""
    if order_by:
        return sort_rows(clean, *order_by).limit(n)
    return clean.limit(n)


def undated_sales(clean: DataFrame) -> DataFrame:
    """Clean sales whose date text gives no year and month."""
    return clean.filter(sale_date(F.col("fecha")).isNull())


# Reference SQL (DuckDB): price and volume index of every region and month against the year before.
YEARLY_PRICE_VOLUME_SQL = f"""
WITH t AS (
  SELECT region, producto, anio, mes, sum(cantidad) AS units, sum(venta_total) AS revenue
  FROM ({_DATED_CLEAN_SQL}) d WHERE anio IS NOT NULL GROUP BY ALL
)
SELECT t.region, t.anio, t.mes, count(*) AS productos,
       sum(t.revenue) / sum(t.units * b.revenue / b.units) AS price_index,
       sum(t.units * b.revenue / b.units) / sum(b.revenue) AS volume_index
FROM t JOIN t b ON b.region = t.region AND b.producto = t.producto AND b.anio = t.anio - 1 AND b.mes = t.mes
WHERE t.units > 0 AND t.revenue > 0 AND b.units > 0 AND b.revenue > 0
GROUP BY t.region, t.anio, t.mes
"""


def price_volume_index(clean: DataFrame) -> DataFrame:
    """Per region and month: how far prices and units moved revenue against the year before.

    Compared are the products with positive units and revenue in both months.
    This month's units at last year's prices separate the two effects, so the
    product of both indexes is the change of revenue. Undated sales are left out.
    """
    totals = with_sale_month(clean).filter(F.col("anio").isNotNull()).groupBy("region", "producto", "anio", "mes").agg(
        F.sum("cantidad").alias("units"), total_amount(line_amount()).alias("revenue")
    ).filter((F.col("units") > 0) & (F.col("revenue") > 0))
    years = Window.partitionBy("region", "producto", "mes").orderBy("anio")  # one row per year
    before = F.lag(F.struct("anio", "units", "revenue")).over(years)
    comparable = totals.withColumn("before", before).filter(F.col("before.anio") == F.col("anio") - 1)
    at_old_prices = total_amount(F.col("units") * F.col("before.revenue") / F.col("before.units"))
    return comparable.groupBy("region", "anio", "mes").agg(
        F.count(F.lit(1)).alias("productos"),
        (total_amount("revenue") / at_old_prices).alias("price_index"),
        (at_old_prices / total_amount("before.revenue")).alias("volume_index"),
    )
