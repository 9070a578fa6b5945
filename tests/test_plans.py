"""Shape of the physical plans: no Python in the core jobs, partial
aggregation and top-k before shuffles, pruned scans."""

import os

from ledgerline import queries as q
from ledgerline.operators import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("clean_table", "run_counts", "monthly_summary", "duplicate_rows", "landing_file_check", "snapshot_summaries"):
        plan = _plan(getattr(q, name)(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_top_k_is_partial_before_the_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert "TakeOrderedAndProject" in _plan(reports.top_sales(q.clean_feed(spark, folder)))
    for name in ("top_sales_per_region", "top_products_per_month"):
        df = getattr(q, name)(spark, folder)
        text = df._jdf.queryExecution().optimizedPlan().toString()
        assert "WindowGroupLimit" in text, name


def test_dedup_aggregates_partially(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(q.clean_table(spark, folder))
    assert plan.count("HashAggregate") >= 2


def test_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(q.product_totals(spark, folder))
    assert "nota" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "source_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_per_region_candidates_are_limited_before_the_shuffle(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    conformed = q.conformed_feed(spark, os.path.join(data_dir, "sf0.001"))
    ranked = conformed.withColumn("_r", F.row_number().over(Window.partitionBy("region").orderBy(F.desc("cantidad"))))
    text = ranked.filter(F.col("_r") <= 100)._jdf.queryExecution().executedPlan().toString()
    assert text.count("WindowGroupLimit") >= 2


def test_refresh_scan_reads_only_the_sales_columns(spark, data_dir):
    from ledgerline.operators import cleaning, conform
    from ledgerline.sources.feed import read_feed, table_path

    raw = read_feed(spark, table_path(os.path.join(data_dir, "sf0.001"), "feed_rows"))
    plan = _plan(cleaning.clean_table(conform.conform_schema(raw, keep=())))
    schema = plan.split("ReadSchema")[1].split("\n")[0]
    for c in ("fecha", "region", "producto", "cantidad", "precio_unitario"):
        assert c in schema
    for c in ("row_pos", "source_file", "nota"):
        assert c not in schema
