from collections import Counter

from ledgerline.operators import quality

DDL = "fecha string, region string, producto string, cantidad bigint, precio_unitario double"

# Made-up sales with names in several spellings, one of them with a decomposed accent.
SALES = [
    ("2025-01-01", "Bahía", "Caja", 1, 1.0), ("2025-01-02", "Bahía", "caja ", 1, 1.0), ("2025-01-03", "Bahi\u0301a", "Caja", 1, 1.0),
    ("2025-01-01", "BAHIA", "Caja", 1, 1.0), ("2025-01-04", "Sur", "Caja  roja", 2, 1.0), ("2025-01-04", "sur", "Caja roja", 2, 1.0),
]


def test_spellings_get_the_most_frequent_name(spark):
    clean = spark.createDataFrame(SALES, DDL)
    names = quality.preferred_names(clean)
    got = {(r["column_name"], r["spelling"]): (r["preferred"], r["sales"]) for r in names.collect()}
    assert got == {
        ("region", "Bahía"): ("Bahía", 2), ("region", "Bahi\u0301a"): ("Bahía", 1), ("region", "BAHIA"): ("Bahía", 1),
        ("region", "Sur"): ("Sur", 1), ("region", "sur"): ("Sur", 1),
        ("producto", "Caja"): ("Caja", 3), ("producto", "caja "): ("Caja", 1),
        ("producto", "Caja  roja"): ("Caja  roja", 1), ("producto", "Caja roja"): ("Caja  roja", 1),
    }
    rows = Counter(tuple(r) for r in quality.with_preferred_names(clean, names).collect())
    assert rows[("2025-01-04", "Sur", "Caja  roja", 2, 1.0)] == 2 and sum(rows.values()) == len(SALES)


def test_numbers_far_from_the_median_are_listed(spark):
    rows = [("d", "r", "p", q, 10.0) for q in (1, 2, 3, -25, 16)] + [("d", "r", "p", 2, x) for x in (1.0, 100.0, 80.0, 1.25)]
    found = {(r["cantidad"], r["precio_unitario"]): r["out_of_range"] for r in quality.out_of_range_sales(spark.createDataFrame(rows, DDL)).collect()}
    assert found == {(-25, 10.0): ["cantidad"], (2, 1.0): ["precio_unitario"], (2, 100.0): ["precio_unitario"]}
