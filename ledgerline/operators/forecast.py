"""Demand forecasts from past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import sale_date
from ledgerline.plans import workspace

#: Months of the recent past that tell how much of a product a region sells.
RECENT = 12

#: Units' worth of weight that the product's sales in all regions have beside a region's own.
PRIOR_UNITS = 20


def demand_forecast(clean: DataFrame, year: int, month: int, months: int = 3) -> DataFrame:
    """Units of each product that each region will sell in ``months`` months from ``month`` of ``year``.

    Only earlier sales are used, and each region and product that has one gets
    a row for each month. Single months of one product in one region are mostly
    chance, so the level is an average over the ``RECENT`` months, drawn
    towards the region's usual share of the product's sales everywhere, the
    more so the fewer units it rests on. The
    season is taken from all products together: how the same month of the year
    before compared with its whole year. Undated sales are left out.

    The sales are read once: all figures come from the units of each region and
    product, which are written to the shared folder.
    """
    spark = clean.sparkSession
    start = year * 12 + month - 1
    day = sale_date("fecha")
    at = F.year(day) * 12 + F.month(day) - 1
    past = clean.withColumn("at", at).filter(F.col("at") < start)
    recent = F.when(F.col("at") >= start - RECENT, F.col("cantidad")).otherwise(0)
    year_before = [F.sum(F.when(F.col("at") == start + i - 12, F.col("cantidad")).otherwise(0)).alias(f"month_{i}") for i in range(months)]
    folder = workspace.new_run_folder(spark, "demand_forecast")
    past.groupBy("region", "producto").agg(F.sum(recent).alias("units"), *year_before).write.parquet(folder)
    pairs = spark.read.parquet(folder)
    products = pairs.groupBy("producto").agg(F.sum("units").alias("product_units"))
    regions = pairs.groupBy("region").agg(F.sum("units").alias("region_units"))

    totals = pairs.agg(F.sum("units"), *[F.sum(f"month_{i}") for i in range(months)]).first()
    all_units, *same_month = [float(units or 0) for units in totals]
    season = [units * RECENT / all_units if all_units else 1.0 for units in same_month]
    expected = F.col("product_units") * F.col("region_units") / (all_units or 1.0)
    level = F.when(expected > 0, (F.col("units") + PRIOR_UNITS) / (1 + PRIOR_UNITS / expected)).otherwise(0.0) / RECENT
    rows = pairs.select("region", "producto", "units").join(products, "producto").join(regions, "region")
    coming = F.lit(start) + F.col("ahead")
    return rows.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).select(
        "region", "producto", F.floor(coming / 12).cast("int").alias("anio"), (coming % 12 + 1).cast("int").alias("mes"),
        (level * F.get(F.array(*map(F.lit, season)), F.col("ahead"))).alias("unidades"),
    )
