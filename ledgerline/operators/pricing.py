"""Price lists recovered from sales: the list price of each product over time, and what discounts cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import sale_date, total_amount
from ledgerline.operators.cleaning import CLEAN_ROWS_SQL, utc_date_sql

# Reference SQL (DuckDB): the periods in which each product kept one list price.
LIST_PRICE_PERIODS_SQL = f"""
WITH s AS (
  SELECT producto, CAST(date_trunc('month', {utc_date_sql('fecha')}) AS DATE) AS month, precio_unitario AS price, cantidad
  FROM ({CLEAN_ROWS_SQL}) c WHERE cantidad > 0 AND precio_unitario > 0
),
p AS (SELECT producto, month, price, count(*) AS n, sum(cantidad) AS units FROM s WHERE month IS NOT NULL GROUP BY ALL),
l AS (SELECT *, first_value(price) OVER (PARTITION BY producto, month ORDER BY n DESC, price DESC) AS list_price FROM p),
m AS (
  SELECT producto, month, list_price, sum(units) AS units, coalesce(sum(units) FILTER (price < list_price), 0) AS below,
         coalesce(sum(units * (list_price - price)) FILTER (price < list_price), 0) AS lost
  FROM l GROUP BY ALL
),
c AS (SELECT *, list_price IS DISTINCT FROM lag(list_price) OVER (PARTITION BY producto ORDER BY month) AS changed FROM m),
r AS (SELECT *, count_if(changed) OVER (PARTITION BY producto ORDER BY month) AS period FROM c)
SELECT producto, min(month) AS first_month, max(month) AS last_month, list_price, CAST(sum(units) AS BIGINT) AS unidades,
       CAST(sum(below) AS BIGINT) AS discounted_units, CAST(sum(lost) AS DOUBLE) AS discount_total
FROM r GROUP BY producto, period, list_price
"""


def price_list(clean: DataFrame) -> DataFrame:
    """Each product's list prices: from which month to which one held, and what selling below it cost.

    A month's list price is the one that most of its sales have, the higher
    one among equals. Successive months with the same list price are one
    period, and months without sales don't end it. Returns and undated sales
    are left out. Sales are first counted per product, month and price, so the
    windows see one row for each of these, however many sales there are.
    """
    month = F.trunc(sale_date("fecha"), "month")
    sold = clean.filter((F.col("cantidad") > 0) & (F.col("precio_unitario") > 0)).withColumn("month", month)
    prices = sold.filter(F.col("month").isNotNull()).groupBy("producto", "month", F.col("precio_unitario").alias("price")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cantidad").alias("units")
    )
    usual = F.max(F.struct("n", "price")).over(Window.partitionBy("producto", "month"))["price"]
    below = F.when(F.col("price") < F.col("list_price"), F.col("units")).otherwise(0)
    months = prices.withColumn("list_price", usual).groupBy("producto", "month", "list_price").agg(
        F.sum("units").alias("units"), F.sum(below).alias("below"), total_amount(below * (F.col("list_price") - F.col("price"))).alias("lost")
    )
    in_order = Window.partitionBy("producto").orderBy("month")
    changed = (~F.col("list_price").eqNullSafe(F.lag("list_price").over(in_order))).cast("int")
    periods = months.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_order))
    return periods.groupBy("producto", "period", "list_price").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("units").alias("unidades"),
        F.sum("below").alias("discounted_units"),
        total_amount("lost").alias("discount_total"),
    ).select("producto", "first_month", "last_month", "list_price", "unidades", "discounted_units", "discount_total")
