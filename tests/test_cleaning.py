from pyspark.sql import functions as F

from sales_rows import DIRTY, MINI, raw_rows
from ledgerline.functions import SALES_COLUMNS
from ledgerline.operators import cleaning, conform, reports


def conformed(spark, rows, partitions=None):
    df = raw_rows(spark, rows)
    if partitions:
        df = df.repartition(partitions)
    return conform.conform_schema(df)


def test_dirty_counts(spark):
    counts = cleaning.run_counts(conformed(spark, DIRTY)).first().asDict()
    assert counts == {
        "rows_read": 10, "rows_inserted": 10, "duplicates_removed": 2,
        "null_rows_removed": 2, "clean_rows": 6, "summary_rows": 4,
    }


def test_dirty_drop_nulls_alone_keeps_repeats(spark):
    assert cleaning.drop_nulls(conformed(spark, DIRTY)).count() == 7


def test_dirty_summary_in_order(spark):
    clean = cleaning.clean_table(conformed(spark, DIRTY))
    rows = [tuple(r) for r in reports.monthly_summary(clean).collect()]
    assert rows == [("Norte", 2025, 1, 73.5), ("Sur", None, None, 10.0), ("Sur", 2025, 2, -5.0), ("norte", 2025, 1, 21.0)]


def test_duplicate_rows_and_first_rows_partition_the_input(spark):
    c = conformed(spark, DIRTY)
    firsts = {r["row_pos"] for r in cleaning.dedup_exact(c).collect()}
    repeats = {r["row_pos"] for r in cleaning.duplicate_rows(c).collect()}
    assert repeats == {1, 6}
    assert firsts.isdisjoint(repeats) and firsts | repeats == set(range(len(DIRTY)))


def test_duplicate_groups_and_null_rows(spark):
    c = conformed(spark, DIRTY)
    groups = {r["first_row_pos"]: r["copies"] for r in cleaning.duplicate_groups(c).collect()}
    assert groups == {0: 2, 5: 2}
    nulls = {r["row_pos"]: list(r["null_columns"]) for r in cleaning.null_rows(c).collect()}
    assert nulls == {5: ["producto"], 7: ["region"]}


def test_null_counts_include_zero_rows(spark):
    counts = {r["column_name"]: r["null_rows"] for r in conform.null_counts(conformed(spark, DIRTY)).collect()}
    assert counts == {"fecha": 0, "region": 1, "producto": 2, "cantidad": 0, "precio_unitario": 0}


def test_empty_input_gives_zero_counts(spark):
    empty = conform.conform_schema(raw_rows(spark, []))
    assert list(cleaning.run_counts(empty).first()) == [0, 0, 0, 0, 0, 0]
    assert reports.monthly_summary(cleaning.clean_table(empty)).count() == 0


def test_mini_reports(spark):
    clean = cleaning.clean_table(conformed(spark, MINI))
    summary = [tuple(r) for r in reports.monthly_summary(clean).collect()]
    assert summary == [("Este", 2025, 1, 100.0), ("Norte", 2024, 12, 21.0), ("Norte", 2025, 1, 129.99),
                       ("Sur", 2025, 1, 30.0), ("Sur", 2025, 3, 12.5)]
    products = [tuple(r) for r in reports.product_totals(clean).collect()]
    assert [p[:3] for p in products] == [("P2", 2, 5), ("P3", 1, 5), ("P1", 3, 15)]
    assert [round(p[3], 9) for p in products] == [129.99, 100.0, 63.5]
    avg = {r["region"]: r["promedio_venta"] for r in reports.region_average(clean).collect()}
    assert abs(avg["Este"] - 100.0) < 1e-9 and abs(avg["Norte"] - 150.99 / 3) < 1e-9 and abs(avg["Sur"] - 21.25) < 1e-9
    top = [tuple(r) for r in reports.top_sales(clean, 3).collect()]
    assert top == [("2025-01-15", "Este", "P3", 100.0), ("2025-01-31", "Norte", "P2", 99.99),
                   ("2025-01-01", "Norte", "P1", 30.0)]


def test_cleaning_is_idempotent_and_partition_independent(spark):
    rows = DIRTY * 3 + MINI + [("2025-01-10", "Norte ", "P1", "2", "10.50"), ("2025-01-10", "Norte", "P1", "2.0", "10.5")]
    base = sorted(tuple(r) for r in cleaning.clean_table(conformed(spark, rows)).collect())
    for parts in (1, 3, 7):
        again = sorted(tuple(r) for r in cleaning.clean_table(conformed(spark, rows, parts)).collect())
        assert again == base
    clean_df = cleaning.clean_table(conformed(spark, rows))
    twice = cleaning.clean_table(clean_df.withColumn("row_pos", F.lit(0).cast("bigint")))
    assert sorted(tuple(r) for r in twice.collect()) == base
    counts = cleaning.run_counts(conformed(spark, rows)).first()
    assert counts["rows_read"] == counts["duplicates_removed"] + counts["null_rows_removed"] + counts["clean_rows"]


def test_clean_rows_match_brute_force(spark):
    rows = DIRTY + MINI + DIRTY[:4]
    c = conformed(spark, rows)
    local = [tuple(r[c] for c in SALES_COLUMNS) for r in c.collect()]
    expected = sorted({r for r in local if None not in r})
    assert sorted(tuple(r) for r in cleaning.clean_table(c).collect()) == expected


def test_top_per_group_reports(spark):
    rows = [("2025-01-%02d" % (i % 28 + 1), "Norte" if i % 3 else "Sur", f"P{i % 13}", str(i % 7 + 1), "%.2f" % (i * 1.5 % 40 + 1))
            for i in range(300)]
    clean = cleaning.clean_table(conformed(spark, rows))
    per_region = reports.top_sales_per_region(clean, 10).collect()
    by_region = {}
    for r in per_region:
        by_region.setdefault(r["region"], []).append(r)
    local = [(r["fecha"], r["region"], r["producto"], r["cantidad"] * r["precio_unitario"]) for r in clean.collect()]
    for region, got in by_region.items():
        mine = sorted([x for x in local if x[1] == region], key=lambda x: (-x[3], x[0], x[2]))[:10]
        got = sorted(got, key=lambda r: r["rank"])
        assert [g["rank"] for g in got] == list(range(1, len(mine) + 1))
        assert [round(g["venta_total"], 9) for g in got] == [round(m[3], 9) for m in mine]
    months = reports.top_products_per_month(clean, 10).collect()
    assert all(1 <= r["rank"] <= 10 for r in months)


def test_preview_finds_distinct_clean_rows_among_repeats(spark):
    # Made-up input where the first 1,500 complete rows are copies of two rows.
    rows = [("2025-01-10", "Norte", "P1", "1", "1.0"), ("2025-01-10", "Norte", "P1", "1", "1.00")] * 750
    rows += [(None, "Sur", "P2", "1", "1")] * 10
    rows += [("2025-01-%02d" % d, "Sur", "P3", "2", "3.5") for d in range(1, 21)]
    c = conformed(spark, rows, 3)
    preview = [tuple(r) for r in reports.preview_rows(cleaning.clean_table(c), 10).collect()]
    clean = {tuple(r) for r in cleaning.clean_table(c).collect()}
    assert len(preview) == 10 and len(set(preview)) == 10 and set(preview) <= clean
    few = conformed(spark, DIRTY)
    assert sorted(tuple(r) for r in reports.preview_rows(cleaning.clean_table(few), 10).collect()) == sorted(
        tuple(r) for r in cleaning.clean_table(few).collect())
