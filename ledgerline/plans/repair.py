"""The refresh on repaired sales, so that monthly totals are neither split nor doubled.

Dates are read in every notation that names a day, regions and products get
one spelling, and a sale that was entered repeatedly counts once. Sales whose
date can't be read go to a quarantine folder. The clean sales stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import sale_date
from ledgerline.operators import quality, reports
from ledgerline.sources import tables

#: Day, month and year with slashes; year, month and day with dashes. Day and month have one or two digits.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"

REPAIRED_COLUMNS = ("dia", "region", "producto", "cantidad", "precio_unitario")


def sale_day(c: str | Column) -> Column:
    """The calendar day of a sale date text in any known notation; null if it names none."""
    c = F.col(c) if isinstance(c, str) else c

    def written(pattern: str, year: int, month: int, day: int) -> Column:
        part = [F.regexp_extract(c, pattern, i) for i in (year, month, day)]
        return F.concat_ws("-", part[0], F.lpad(part[1], 2, "0"), F.lpad(part[2], 2, "0"))

    return sale_date(F.when(c.rlike(DAY_FIRST), written(DAY_FIRST, 3, 2, 1)).when(c.rlike(YEAR_FIRST), written(YEAR_FIRST, 1, 2, 3)).otherwise(c))


def repaired_sales(named: DataFrame) -> DataFrame:
    """One row per sale that several clean rows may stand for, with their number as ``entries``."""
    return named.filter(F.col("dia").isNotNull()).groupBy(*REPAIRED_COLUMNS).agg(F.count(F.lit(1)).alias("entries"))


def repaired_refresh(clean: DataFrame, run_folder: str, sales_table: str, summary_table: str) -> None:
    """Write the repaired sales and their monthly summary, then point the two tables at them.

    Everything goes to the new ``run_folder``: also the clean sales with the day
    their date names, read once, and in ``quarantine`` those whose date can't be read.
    """
    spark = clean.sparkSession
    clean.withColumn("dia", sale_day("fecha")).write.parquet(f"{run_folder}/clean")
    clean = spark.read.parquet(f"{run_folder}/clean")
    quality.preferred_names(clean).write.parquet(f"{run_folder}/names")
    clean.filter(F.col("dia").isNull()).drop("dia").write.parquet(f"{run_folder}/quarantine")
    named = quality.with_preferred_names(clean, spark.read.parquet(f"{run_folder}/names"))
    repaired_sales(named).write.parquet(f"{run_folder}/sales")
    sales = spark.read.parquet(f"{run_folder}/sales")
    reports.monthly_summary(sales, F.col("dia")).write.parquet(f"{run_folder}/summary")
    tables.point_table(spark, sales_table, f"{run_folder}/sales")
    tables.point_table(spark, summary_table, f"{run_folder}/summary")
