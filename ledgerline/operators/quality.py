"""Quality checks of clean sales: implausible numbers and names spelled in several ways."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import SALES_COLUMNS
from ledgerline.operators.cleaning import CLEAN_ROWS_SQL
from ledgerline.plans.workspace import ship_library

#: How many times larger or smaller than usual a number may be.
USUAL_RANGE = 8

# Reference SQL (DuckDB): clean rows whose quantity or price is far from its product's median.
IMPLAUSIBLE_SALES_SQL = f"""
WITH c AS ({CLEAN_ROWS_SQL}),
m AS (
  SELECT producto, median(abs(CAST(cantidad AS DOUBLE))) AS usual_cantidad, median(abs(precio_unitario)) AS usual_precio
  FROM c GROUP BY producto
)
SELECT * FROM (
  SELECT c.fecha, c.region, c.producto, c.cantidad, c.precio_unitario, m.usual_cantidad, m.usual_precio,
    list_filter([CASE WHEN abs(c.cantidad) > 8 * usual_cantidad THEN 'cantidad' END,
                 CASE WHEN abs(c.precio_unitario) > 8 * usual_precio OR abs(c.precio_unitario) < usual_precio / 8
                      THEN 'precio_unitario' END], lambda x: x IS NOT NULL) AS out_of_range
  FROM c JOIN m USING (producto)
) r WHERE len(out_of_range) > 0
"""


def out_of_range_sales(clean: DataFrame) -> DataFrame:
    """Clean sales whose quantity or price is implausible for their product.

    Sizes are compared without their sign, so returns are judged like sales. A
    quantity is out of range above ``USUAL_RANGE`` times its product's median,
    a price also below the median divided by it. ``out_of_range`` names the
    columns concerned. A median is merged from counts of distinct values, so a
    product with very many sales is reduced before the shuffle.
    """
    quantity, price = F.abs(F.col("cantidad").cast("double")), F.abs("precio_unitario")
    usual = clean.groupBy("producto").agg(F.median(quantity).alias("usual_cantidad"), F.median(price).alias("usual_precio"))
    far_quantity = quantity > F.col("usual_cantidad") * USUAL_RANGE
    far_price = (price > F.col("usual_precio") * USUAL_RANGE) | (price < F.col("usual_precio") / USUAL_RANGE)
    named = F.array_compact(F.array(F.when(far_quantity, F.lit("cantidad")), F.when(far_price, F.lit("precio_unitario"))))
    return (
        clean.join(usual, "producto")
        .filter(far_quantity | far_price)
        .select(*SALES_COLUMNS, "usual_cantidad", "usual_precio", named.alias("out_of_range"))
    )


def plain_name(name: str) -> str:
    """A name without accents, case and surplus white space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join(letters.lower().split())


def preferred_names(clean: DataFrame, cols=("region", "producto")) -> DataFrame:
    """The preferred spelling of every spelling found in ``cols``.

    Spellings with the same plain name belong together; the one with most
    sales is preferred, the first in code-point order among equals. Only the
    distinct spellings are brought to their plain form.
    """
    ship_library(clean.sparkSession)
    plain = F.pandas_udf(lambda names: names.map(plain_name), "string")
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in cols]))
    together = clean.groupBy(*cols).agg(F.count(F.lit(1)).alias("sales"))  # far fewer rows than sales
    found = together.select(each.alias("name"), "sales").groupBy("name.column_name", "name.spelling").agg(F.sum("sales").alias("sales"))
    together = Window.partitionBy("column_name", "plain").orderBy(F.desc("sales"), "spelling")
    return found.withColumn("plain", plain("spelling")).select(
        "column_name", "spelling", F.first("spelling").over(together).alias("preferred"), "sales"
    )


def with_preferred_names(clean: DataFrame, names: DataFrame, cols=("region", "producto")) -> DataFrame:
    """The clean rows under the preferred names; rows that become equal are all kept."""
    out = clean
    for c in cols:
        chosen = names.filter(F.col("column_name") == c).select(F.col("spelling").alias(c), F.col("preferred").alias("_preferred"))
        out = out.join(chosen, c).drop(c).withColumnRenamed("_preferred", c)
    return out.select(*clean.columns)
