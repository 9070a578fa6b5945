"""Repaired sales, price lists, explained totals and demand forecasts."""

import datetime
import os
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerline import queries as q
from ledgerline.functions import SALES_COLUMNS
from ledgerline.operators import forecast, pricing
from ledgerline.operators.conform import SALES_SCHEMA
from ledgerline.plans import repair, workspace


def day_of(text):
    """The day a date text names, worked out without Spark; None if it names none."""
    slashes = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    dashes = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    try:
        if slashes or dashes:
            return datetime.date(*map(int, slashes.group(3, 2, 1) if slashes else dashes.groups()))
        if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}", text):
            moment = datetime.datetime.fromisoformat(text)
            return (moment.astimezone(datetime.timezone.utc) if moment.tzinfo else moment).date()
    except ValueError:
        pass
    return None


def test_days_are_read_in_every_notation(spark):
    texts = {"5/1/2025": "2025-01-05", "31/12/2024": "2024-12-31", "2025-1-5": "2025-01-05", "2025-01-31T22:45:00-03:00": "2025-02-01",
             "31/2/2025": None, "1/13/2025": None, "2025": None, "5/1/25": None, "2025-1-5 10:00:00": None, "": None}
    found = spark.createDataFrame([(t,) for t in texts], "fecha string").select("fecha", repair.sale_day("fecha").cast("string"))
    assert dict(map(tuple, found.collect())) == texts


def test_a_list_price_lasts_over_months_without_sales(spark):
    rows = [("2025-01-03", 2, 10.0), ("2025-01-04", 1, 10.0), ("2025-01-05", 4, 8.0), ("2025-03-01", 1, 10.0), ("2025-04-01", 1, 12.0),
            ("2025-04-02", 3, 11.0), ("2025-05-01", -1, 50.0), ("no date", 9, 50.0)]
    frame = spark.createDataFrame([(d, "Sur", "P", n, p) for d, n, p in rows], SALES_SCHEMA)
    got = sorted(tuple(r)[1:] for r in pricing.price_list(frame).collect())
    day = datetime.date
    assert got == [(day(2025, 1, 1), day(2025, 3, 1), 10.0, 8, 4, 8.0), (day(2025, 4, 1), day(2025, 4, 1), 12.0, 4, 3, 3.0)]
    assert pricing.price_list(frame.limit(0)).count() == 0


def test_explained_movements_add_up(spark, data_dir):
    for r in q.summary_changes(spark, os.path.join(data_dir, "sf0.01")).collect():
        assert abs(r["previous_total"] + r["added"] + r["cancelled"] + r["corrected"] - r["total_ventas"]) < 0.03


def test_forecasts_beat_the_year_before_and_ignore_later_sales(spark):
    # Made-up sales: steady demand with chance, twice as high in the last quarter.
    draw = np.random.default_rng(7)
    usual = draw.uniform(1, 12, (4, 15))
    sold = {(r, p, y, m): int(draw.poisson(usual[r, p] * (2 if m > 9 else 1)))
            for r in range(4) for p in range(15) for y in (2023, 2024, 2025) for m in range(1, 13)}
    rows = [(f"{y}-{m:02}-10", f"R{r}", f"P{p}", n, 1.0) for (r, p, y, m), n in sold.items() if n]
    frame = spark.createDataFrame([*rows, ("no date", "R0", "P0", 900, 1.0)], SALES_SCHEMA)
    got = {(int(r[0][1:]), int(r[1][1:]), r[2], r[3]): r[4] for r in forecast.demand_forecast(frame, 2025, 10).collect()}
    earlier = frame.filter(F.col("fecha") < "2025-10")
    again = {(int(r[0][1:]), int(r[1][1:]), r[2], r[3]): r[4] for r in forecast.demand_forecast(earlier, 2025, 10).collect()}
    assert got.keys() == again.keys() and len(got) == 180 and max(abs(got[k] - again[k]) for k in got) < 1e-9
    error = sum((got[k] - sold[k]) ** 2 for k in got)
    assert error < 0.75 * sum((sold[r, p, y - 1, m] - sold[r, p, y, m]) ** 2 for r, p, y, m in got)
    assert abs(sum(got.values()) / sum(sold[k] for k in got) - 1) < 0.1
    over_new_year = forecast.demand_forecast(frame, 2025, 12, 2).select("anio", "mes").distinct().collect()
    assert sorted(map(tuple, over_new_year)) == [(2025, 12), (2026, 1)]
    assert forecast.demand_forecast(frame.limit(0).select(*SALES_COLUMNS), 2025, 10).count() == 0


def written_sales(spark):
    """Made-up clean sales, stored in a folder of their own."""
    rows = [("2024-11-03", "Norte", "A", 3, 2.0), ("5/9/2025", "Norte", "A", 1, 2.0), ("2025-08-01", "Sur", "B", 7, 1.0), ("sin fecha", "sur", "B", 1, 1.0)]
    folder = workspace.new_run_folder(spark, "t")
    spark.createDataFrame(rows, "fecha string, region string, producto string, cantidad long, precio_unitario double").write.parquet(folder)
    return folder


def test_a_forecast_reads_the_sales_once(spark):
    folder = written_sales(spark)
    found = forecast.demand_forecast(spark.read.parquet(folder), 2025, 10, 3)
    assert found.count() == 6
    assert not any(folder.removeprefix("file:") in name for name in found.inputFiles())


def test_a_repair_reads_each_date_once(spark):
    run = workspace.new_run_folder(spark, "t")
    names = workspace.unique_table_name("t_sales"), workspace.unique_table_name("t_summary")
    repair.repaired_refresh(spark.read.parquet(written_sales(spark)), run, *names)
    days = {r["fecha"]: str(r["dia"]) for r in spark.read.parquet(f"{run}/clean").collect()}
    assert days == {"2024-11-03": "2024-11-03", "5/9/2025": "2025-09-05", "2025-08-01": "2025-08-01", "sin fecha": "None"}
    assert [tuple(r) for r in spark.table(names[1]).orderBy("region", "anio").collect()] == [
        ("Norte", 2024, 11, 6.0), ("Norte", 2025, 9, 2.0), ("Sur", 2025, 8, 7.0)]
