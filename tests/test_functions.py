import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (NULL_TOKENS, mean_amount, nullify_tokens, parse_price, parse_quantity, round_money, sale_date,
                                  total_amount)
from ledgerline.operators.conform import MissingColumnError, conform_schema
from sales_rows import raw_rows


def test_null_tokens_exact_match(spark):
    values = list(NULL_TOKENS) + ["na", "none", "-", " NA", "NA ", "Nulo"]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    out = {r["v"]: r["n"] for r in df.select("v", nullify_tokens("v").alias("n")).collect()}
    for t in NULL_TOKENS:
        assert out[t] is None
    for v in ["na", "none", "-", " NA", "NA ", "Nulo"]:
        assert out[v] == v


@pytest.mark.parametrize(
    "text,expected",
    [("3", 3), ("3.0", 3), ("3.000", 3), ("-2", -2), ("+4", 4), ("0", 0), ("-0", 0), ("500", 500), (None, None)],
)
def test_quantity_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(parse_quantity("c").alias("q")).first()["q"] == expected


@pytest.mark.parametrize("text,expected", [("10.5", 10.5), ("10.50", 10.5), ("12", 12.0), ("-3.25", -3.25), ("0.1", 0.1)])
def test_price_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(parse_price("c").alias("p")).first()["p"] == expected


@pytest.mark.parametrize("column,bad", [("cantidad", "2.5"), ("cantidad", "abc"), ("cantidad", " 3"),
                                        ("cantidad", "99999999999999999999"), ("precio_unitario", "1,5"),
                                        ("precio_unitario", "NaN5"), ("precio_unitario", "1e3")])
def test_invalid_number_fails_naming_column(spark, column, bad):
    row = {"fecha": "2025-01-10", "region": "Norte", "producto": "P1", "cantidad": "1", "precio_unitario": "1.0"}
    row[column] = bad
    df = conform_schema(raw_rows(spark, [tuple(row.values())]))
    with pytest.raises(Exception) as err:
        df.collect()
    assert column in str(err.value)


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("2025-01-10", "Norte", "P1", "1")], "fecha string, region string, producto string, cantidad string")
    with pytest.raises(MissingColumnError, match="precio_unitario"):
        conform_schema(df)


def test_columns_bound_by_name_extra_dropped(spark):
    df = spark.createDataFrame(
        [("10.50", "x", 'P "1", caja', "Norte", "2", "2025-01-10")],
        "precio_unitario string, nota string, producto string, region string, cantidad string, fecha string",
    )
    row = conform_schema(df, keep=()).first()
    assert tuple(row) == ("2025-01-10", "Norte", 'P "1", caja', 2, 10.5)


@pytest.mark.parametrize(
    "text,year,month",
    [
        ("2025-01-10", 2025, 1),
        ("2025-01-10 08:00", 2025, 1),
        ("2025-01-10 14:07:00", 2025, 1),
        ("2025-01-10T14:07:00.123", 2025, 1),
        ("2025-01-31T23:30:00-02:00", 2025, 2),
        ("2025-01-31T22:45:00-03:00", 2025, 2),
        ("2025-03-01T01:00:00+02:00", 2025, 2),
        ("2024-12-31T23:59Z", 2024, 12),
        ("2024-02-29", 2024, 2),
        ("10/02/2025", None, None),
        ("2025-1-5", None, None),
        ("2024-02-30", None, None),
        ("2023-02-29", None, None),
        ("2024-13-01", None, None),
        ("now", None, None),
        ("2025", None, None),
        ("20250110", None, None),
        ("2025-01-10?", None, None),
        ("sin fecha", None, None),
        ("2460000.5", None, None),
        ("2025-01-10 25:00", None, None),
        ("2025-01-10T", None, None),
        (" 2025-01-10", None, None),
    ],
)
def test_sale_date(spark, text, year, month):
    df = spark.createDataFrame([(text,)], "f string").select(sale_date("f").alias("d"))
    row = df.select(F.year("d").alias("y"), F.month("d").alias("m")).first()
    assert (row["y"], row["m"]) == (year, month)


@pytest.mark.parametrize(
    "value,expected", [(0.125, 0.12), (-0.125, -0.12), (0.375, 0.38), (0.545, 0.55), (1.015, 1.01), (2.675, 2.68)]
)
def test_round_money_matches_scaled_half_even(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_money("x").alias("r")).first()["r"] == expected


@pytest.mark.parametrize("bad_row", [
    (None, "Norte", "P1", "abc", "1.0"),
    ("2025-01-10", "NA", "P1", "1", "x"),
    ("2025-01-10", "Norte", "", "2.5", "1.0"),
])
def test_invalid_number_fails_even_on_rows_dropped_for_nulls(spark, bad_row):
    from ledgerline.operators import cleaning, reports

    good = [("2025-01-10", "Norte", "P1", "1", "1.0")] * 3
    conformed = conform_schema(raw_rows(spark, good + [bad_row]))
    for df in (cleaning.clean_table(conformed), reports.monthly_summary(cleaning.clean_table(conformed)),
               cleaning.drop_nulls(conformed), cleaning.run_counts(conformed)):
        with pytest.raises(Exception, match="invalid number"):
            df.collect()


def test_revenue_does_not_depend_on_row_order(spark):
    amounts = [1e16, 0.1, 0.2, -1e16, 0.3, 1e-3, 7e12, 0.7] * 40

    def totals(rows, parts):
        df = spark.createDataFrame([(a,) for a in rows], "amount double").repartition(parts)
        return tuple(df.agg(total_amount("amount"), mean_amount("amount")).first())

    found = {totals(rows, parts) for rows in (amounts, amounts[::-1], sorted(amounts)) for parts in (1, 3, 7)}
    assert found == {(280000000000052.04, 280000000000052.04 / 320)}


def test_very_large_amounts_are_summed_in_any_order(spark):
    amounts = [1e18, 3.5, -1e18, 7e26, 1e19, -7e26, 123456789012345678901.0, 0.25, None] * 30
    found = {spark.createDataFrame([(a,) for a in rows], "amount double").repartition(parts).agg(total_amount("amount")).first()[0]
             for rows in (amounts, amounts[::-1]) for parts in (1, 5)}
    assert found == {float(30 * (10**19 + int(123456789012345678901.0)) + 112)}
    df = spark.createDataFrame([(1e300,), (1.0,), (-1e28,)], "amount double")
    assert df.agg(total_amount("amount")).first()[0] == 1e300
    assert df.filter("amount > 0").selectExpr("amount * 1e300 AS amount").agg(total_amount("amount")).first()[0] == float("inf")


def test_revenue_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "amount double")
    assert tuple(df.agg(total_amount("amount"), mean_amount("amount")).first()) == (None, None)
