import pytest
from pyspark.sql import functions as F

from ledgerline.plans import snapshots, workspace
from ledgerline.sources import landing

HEADER = "fecha,region,producto,cantidad,precio_unitario"


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("a,,c", ["a", "", "c"]),
        (",x", ["", "x"]),
        ("a,", ["a", ""]),
        ("", [""]),
        ('"P ""1"", caja",2', ['P "1", caja', "2"]),
        ('"",x', ["", "x"]),
        ('a,"b,c",d', ["a", "b,c", "d"]),
        ('Manguera 24",3', ['Manguera 24"', "3"]),
        ('"' + "x" * 5000 + '",1', ["x" * 5000, "1"]),
    ],
)
def test_split_csv_line(spark, line, fields):
    df = spark.createDataFrame([(line,)], "t string")
    assert df.select(landing.split_csv_line(F.col("t")).alias("f")).first()["f"] == fields


def _files(spark, files):
    """Made-up landed files: {file_id: (file_name, landed_at, [lines])}."""
    meta = [(fid, name, ts, "test") for fid, (name, ts, _) in files.items()]
    lines = [(fid, i, text) for fid, (_, _, ls) in files.items() for i, text in enumerate(ls)]
    f = spark.createDataFrame(meta, "file_id bigint, file_name string, landed_at string, producer string").withColumn(
        "landed_at", F.to_timestamp("landed_at")
    )
    l = spark.createDataFrame(lines, "file_id bigint, line_no int, text string")
    return f, l


CASES = {
    1: ("ventas_20251202_0800.csv", "2025-12-02 08:00:00", [HEADER, "2025-11-01,Norte,P1,2,10.5", ""]),
    2: ("ventas_20251203_0800.csv", "2025-12-03 08:00:00", ["fecha,region,producto,cantidad,precio", "x,y,z,1,2"]),
    3: ("ventas_20251204_0800.csv", "2025-12-04 08:00:00", [HEADER, "2025-11-01,Norte,P1,2"]),
    4: ("ventas_20251205_0800.csv", "2025-12-05 08:00:00", [HEADER, "2025-11-01,Norte,P1,2.5,1"]),
    5: ("ventas_20251206_0800.csv", "2025-12-06 08:00:00", [HEADER]),
    6: ("ventas_20251207_0800.csv", "2025-12-07 08:00:00",
        ["producto,nota,fecha,cantidad,region,precio_unitario", '"P ""1"", caja",x,2025-11-02,3.0,Sur,7', "P2,,NA,1,Sur,1"]),
    7: ("ventas_20251201_0800.csv", "2025-12-08 08:00:00", [HEADER, "2025-11-01,Norte,P1,2,10.5"]),
    8: ("ventas_20251207_0800.csv", "2025-12-09 08:00:00", [HEADER, "2025-11-03,Norte,P1,1,1"]),
    9: ("ventas_20251206_0800.csv", "2025-12-10 08:00:00", [HEADER, "2025-11-03,Este,P1,1,1"]),
}


def test_file_check_statuses(spark):
    f, l = _files(spark, CASES)
    got = {r["file_id"]: (r["status"], r["data_lines"]) for r in landing.landing_file_check(f, l).collect()}
    assert got == {
        1: ("valid", 1), 2: ("bad_header", 1), 3: ("bad_field_count", 1), 4: ("bad_number", 1),
        5: ("valid", 0), 6: ("valid", 2), 7: ("valid", 1), 8: ("valid", 1), 9: ("valid", 1),
    }


def test_invalid_files_are_quarantined(spark):
    f, l = _files(spark, CASES)
    folder = workspace.new_run_folder(spark, "t")
    landing.quarantine_files(landing.landing_file_check(f, l), l, folder)
    kept = {(r["file_id"], r["status"]): r["count"] for r in spark.read.parquet(folder).groupBy("file_id", "status").count().collect()}
    assert kept == {(2, "bad_header"): 2, (3, "bad_field_count"): 2, (4, "bad_number"): 2}


def test_rows_bound_by_header_name(spark):
    f, l = _files(spark, CASES)
    rows = {(r["file_id"], r["line_no"]): tuple(r)[2:] for r in landing.landing_rows(f, l).collect()}
    assert rows[(6, 1)] == ("2025-11-02", "Sur", 'P "1", caja', "3.0", "7")
    assert rows[(6, 2)] == (None, "Sur", "P2", "1", "1")
    assert (4, 1) in rows and (3, 1) not in rows and (2, 1) not in rows


def test_arrival_log_statuses(spark):
    f, l = _files(spark, CASES)
    log = {r["file_id"]: r["status"] for r in snapshots.snapshot_file_log(f, l).collect()}
    assert log == {
        1: "accepted", 2: "rejected", 3: "rejected", 4: "rejected", 5: "accepted", 6: "accepted",
        7: "older", 8: "seen_name", 9: "seen_name",
    }
    newest = snapshots.newest_clean_rows(f, l).collect()
    assert sorted(tuple(r) for r in newest) == [("2025-11-02", "Sur", 'P "1", caja', 3, 7.0)]


def test_a_sale_that_returns_has_two_versions(spark):
    sale, other = "2025-11-01,Norte,P1,2,10.5", "2025-11-01,Norte,P1,3,10.5"
    days = [[sale], [sale, other], [], [sale], [sale, "bad"]]
    f, l = _files(spark, {i: (f"{i}.csv", f"2025-12-0{i + 1} 08:00:00", [HEADER, *rows]) for i, rows in enumerate(days)})
    got = {(r["cantidad"], r["valid_from"], r["valid_to"], r["extracts"]) for r in snapshots.sales_history(f, l).collect()}
    assert got == {(2, "0.csv", "2.csv", 2), (3, "1.csv", "2.csv", 1), (2, "3.csv", None, 1)}
