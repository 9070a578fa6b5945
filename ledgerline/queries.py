"""Named jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as Parquet (``feed_rows``, ``landing_files``,
``landing_lines``). Jobs that publish files write them below the session's
shared work folder (see ``ledgerline.plans.workspace``) and return what they
published, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, conform, forecast, pricing, quality, reports
from ledgerline.plans import repair, snapshots, workspace
from ledgerline.sources import landing
from ledgerline.sources.feed import read_feed, table_path

# Reference SQL (DuckDB): the published summary as the CSV report's text fields.
SUMMARY_CSV_TEXT_SQL = f"""
SELECT region, CAST(anio AS VARCHAR) AS anio, CAST(mes AS VARCHAR) AS mes,
       printf('%.2f', total_ventas) AS total_ventas
FROM ({reports.MONTHLY_REVENUE_SQL}) s
"""

# Reference SQL (DuckDB): sales count and revenue per region of the clean rows.
REGION_SALES_SQL = f"""
SELECT region, count(*) AS ventas, sum(cantidad * precio_unitario) AS total_ventas
FROM ({cleaning.CLEAN_ROWS_SQL}) c GROUP BY region ORDER BY total_ventas DESC, region
"""

# Reference SQL (DuckDB): the clean rows in total order.
SORTED_CLEAN_ROWS_SQL = f"""
SELECT * FROM ({cleaning.CLEAN_ROWS_SQL}) c ORDER BY region, fecha, producto, cantidad, precio_unitario
"""

# Reference SQL (DuckDB): every conformed feed row, repeats and nulls kept.
CONFORMED_SALES_SQL = f"""
SELECT fecha, region, producto, cantidad, precio_unitario FROM ({cleaning.CONFORMED_FEED_SQL}) c
"""


def conformed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot ``feed_rows`` bound to the typed sales schema, keyed by ``row_pos``."""
    return conform.conform_schema(read_feed(spark, table_path(folder, "feed_rows")))


def clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of the snapshot ``feed_rows``."""
    return cleaning.clean_table(conformed_feed(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row bound to the typed sales schema (fails on an invalid number)."""
    return conformed_feed(spark, folder)


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """UTC year and month of every distinct sale date text, null when not a valid date."""
    return reports.date_parts(conformed_feed(spark, folder))


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity times unit price of every feed row, repeats and nulls kept."""
    return reports.line_amounts(conformed_feed(spark, folder))


def require_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null values per required sales column, before any cleaning."""
    return conform.null_counts(conformed_feed(spark, folder))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sales rows: one per distinct complete sale."""
    return clean_feed(spark, folder)


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The first row (smallest position) of every group of equal rows."""
    return cleaning.dedup_exact(conformed_feed(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that exact de-duplication removes."""
    return cleaning.duplicate_rows(conformed_feed(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every group of two or more equal rows, with its size and first position."""
    return cleaning.duplicate_groups(conformed_feed(spark, folder))


def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows without any missing sales value, repeats kept."""
    return cleaning.drop_nulls(conformed_feed(spark, folder))


def null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list: one row per group holding a null, naming the null columns."""
    return cleaning.null_rows(conformed_feed(spark, folder))


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row count report of a refresh."""
    return cleaning.run_counts(conformed_feed(spark, folder))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly revenue summary of ``feed_rows``, computed without publishing."""
    return reports.monthly_summary(clean_feed(spark, folder))


def undated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales whose date text gives no year and month."""
    return reports.undated_sales(clean_feed(spark, folder))


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue per product, highest revenue first."""
    return reports.product_totals(clean_feed(spark, folder))


def region_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sale amount per region."""
    return reports.region_average(clean_feed(spark, folder))


def top_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest clean sales."""
    return reports.top_sales(clean_feed(spark, folder), 10)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten distinct clean rows."""
    return reports.preview_rows(clean_feed(spark, folder), 10)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows in one total order (region, date text, product,
    quantity, price), range-partitioned so the sort is spread over tasks."""
    return reports.sort_rows(clean_feed(spark, folder), "region", "fecha", "producto", "cantidad", "precio_unitario")


def monthly_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue per product and month."""
    return reports.monthly_product_totals(clean_feed(spark, folder))


def region_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue per region and product."""
    return reports.region_product_totals(clean_feed(spark, folder))


def top_sales_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest sales of every region, ranked."""
    return reports.top_sales_per_region(clean_feed(spark, folder), 10)


def monthly_region_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sale amount per region and month."""
    return reports.monthly_region_average(clean_feed(spark, folder))


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with most revenue in every month, ranked."""
    return reports.top_products_per_month(clean_feed(spark, folder))


def _landing(spark: SparkSession, folder: str):
    files = spark.read.parquet(table_path(folder, "landing_files"))
    lines = spark.read.parquet(table_path(folder, "landing_lines"))
    return files, lines


def landing_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Status and data line count of every landed file; the files that aren't valid are copied to a quarantine folder."""
    files, lines = _landing(spark, folder)
    run = workspace.new_run_folder(spark, "landing_file_check")
    landing.landing_file_check(files, lines).write.parquet(f"{run}/checked")
    checked = spark.read.parquet(f"{run}/checked")
    landing.quarantine_files(checked, lines, f"{run}/quarantine")
    return checked


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Text rows of every landed file with a usable header and field counts."""
    return landing.landing_rows(*_landing(spark, folder))


def snapshot_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue summary of every valid first arrival, tagged with its name."""
    return snapshots.snapshot_summaries(*_landing(spark, folder))


def snapshot_file_log(spark: SparkSession, folder: str) -> DataFrame:
    """The arrival log as the streaming refresh records it, computed in one batch."""
    return snapshots.snapshot_file_log(*_landing(spark, folder))


def landing_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows of the newest accepted landed file, computed in one batch."""
    return snapshots.newest_clean_rows(*_landing(spark, folder))


def out_of_range_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales whose quantity or price is implausible for their product."""
    return quality.out_of_range_sales(clean_feed(spark, folder))


def price_volume_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and month: how far prices and units moved revenue against the year before."""
    return reports.price_volume_index(clean_feed(spark, folder))


def price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Which list price each product had from when to when, and what selling below it cost."""
    return pricing.price_list(clean_feed(spark, folder))


def summary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each monthly total moved between landed extracts: sales added, cancelled and corrected."""
    return snapshots.summary_changes(*_landing(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each region will sell of each product from October to December 2025."""
    return forecast.demand_forecast(clean_feed(spark, folder), 2025, 10, 3)


def repaired_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh on repaired sales: every date notation read, names united, repeated entries merged."""
    run = workspace.new_run_folder(spark, "repaired_refresh")
    names = workspace.unique_table_name("ventas_reparadas"), workspace.unique_table_name("resumen_reparado")
    repair.repaired_refresh(clean_feed(spark, folder), run, *names)
    return spark.table(names[0])
