"""Inputs at the edge of what is accepted; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from sales_rows import raw_rows

from ledgerline.functions.columns import sale_date
from ledgerline.operators import conform, reports
from ledgerline.sources import landing

HEADER = "fecha,region,producto,cantidad,precio_unitario,nota\n"


@pytest.mark.parametrize("quantity, price", [("3\n", "1.5"), ("3", "1.5\n")])
def test_a_line_break_after_a_number_fails_the_load(spark, quantity, price):
    rows = raw_rows(spark, [("2025-01-10", "Norte", "P1", quantity, price)])
    with pytest.raises(Exception):
        conform.conform_schema(rows).collect()


def test_a_line_break_after_a_date_gives_no_date(spark):
    texts = spark.createDataFrame([("2025-01-10\n",), ("2025-01-10 14:07\n",)], "fecha string")
    assert [r[0] for r in texts.select(sale_date(F.col("fecha"))).collect()] == [None, None]


def test_text_after_a_closing_quote_is_kept(spark):
    line = spark.createDataFrame([('"a"b,c,"d""e"',)], "text string")
    assert line.select(landing.split_csv_line(F.col("text"))).first()[0] == ["ab", "c", 'd"e']


def test_largest_sales_per_region_with_one_large_region(spark):
    rows = [("2025-01-10", "Norte", f"P{i:03}", str(i % 40), "1.5") for i in range(400)] + [("2025-01-10", "Sur", "P1", "1", "1.0")]
    got = reports.top_sales_per_region(conform.conform_schema(raw_rows(spark, rows)), 3).collect()
    assert [(r["rank"], r["producto"]) for r in sorted(got, key=lambda r: r["rank"]) if r["region"] == "Norte"] == [
        (1, "P039"), (2, "P079"), (3, "P119")]
    assert len(got) == 4


def tables_name(kind):
    from ledgerline.plans.workspace import unique_table_name

    return unique_table_name(kind)
