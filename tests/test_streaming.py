import os

import pytest
from sales_rows import DIRTY, MINI
from ledgerline.operators.reports import monthly_summary
from ledgerline.plans import workspace
from ledgerline.streaming import incremental_refresh as incremental
from ledgerline.streaming import snapshot_refresh as stream

HEADER = "fecha,region,producto,cantidad,precio_unitario"


def _land(landing, arrival, name, rows, landed_at):
    """Write one made-up snapshot file into its arrival folder."""
    folder = os.path.join(landing, str(arrival))
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([HEADER] + [",".join(r) for r in rows]) + "\n")
    os.utime(path, (landed_at, landed_at))


def _summary(spark, out):
    return [tuple(r) for r in stream.published_summary(spark, out).collect()]


def test_snapshots_replace_each_other(spark):
    base = workspace.new_run_folder(spark, "t").replace("file:", "")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    os.makedirs(landing)
    named = {"clean_table": workspace.unique_table_name("clean"), "summary_table": workspace.unique_table_name("summary")}
    _land(landing, 1, "s1.csv", MINI, 1_700_000_000)
    stream.run_snapshot_refresh(spark, landing, out, ckpt, **named)
    assert len(_summary(spark, out)) == 5

    # Running again with nothing new changes nothing.
    stream.run_snapshot_refresh(spark, landing, out, ckpt, **named)
    assert len(_summary(spark, out)) == 5

    # A second delivery of the same name is logged and ignored.
    _land(landing, 2, "s1.csv", DIRTY, 1_700_000_100)
    # A late file with an older name never replaces the published one.
    _land(landing, 3, "s0.csv", DIRTY, 1_700_000_200)
    # Nor does one whose file time is older than what was already processed.
    _land(landing, 6, "s0b.csv", DIRTY, 1_600_000_000)
    stream.run_snapshot_refresh(spark, landing, out, ckpt, **named)
    assert len(_summary(spark, out)) == 5

    _land(landing, 4, "s2.csv", DIRTY, 1_700_000_300)
    # An invalid newer file is rejected and not published.
    _land(landing, 5, "s3.csv", [("2025-01-01", "Norte", "P1", "2.5", "1")], 1_700_000_400)
    stream.run_snapshot_refresh(spark, landing, out, ckpt, files_per_batch=1, **named)
    summary = _summary(spark, out)
    assert summary == [("Norte", 2025, 1, 73.5), ("Sur", None, None, 10.0), ("Sur", 2025, 2, -5.0), ("norte", 2025, 1, 21.0)]

    log = {r["file_id"]: (r["status"], r["rows_read"], r["clean_rows"]) for r in stream.file_log(spark, out).collect()}
    assert log == {
        1: ("accepted", 6, 6), 2: ("seen_name", None, None), 3: ("older", None, None),
        4: ("accepted", 10, 6), 5: ("rejected", None, None), 6: ("older", None, None),
    }
    assert sorted(tuple(r) for r in stream.published_clean_rows(spark, out).collect())[0] == ("10/02/2025", "Sur", "P2", 4, 2.5)
    assert [(r["file_id"], r["reason"]) for r in stream.quarantined_files(spark, out).collect()] == [(5, "bad_number")]

    # The named tables hold what was published last.
    tables = [stream.published_clean_rows(spark, out), stream.published_summary(spark, out)]
    for name, published in zip(named.values(), tables):
        assert sorted(map(str, spark.table(name).collect())) == sorted(map(str, published.collect()))


def _sales(rows):
    return {tuple(map(str, r)) for r in rows}


def test_only_changes_are_applied(spark, monkeypatch):
    # Made-up extracts: each drops, corrects or adds sales of the one before.
    first = [(f"2025-0{1 + i % 3}-05", "Norte", f"P{i}", str(i), "1.5") for i in range(9)]
    second = [*first[1:], ("2025-02-05", "Sur", "P1", "7", "2"), ("sin fecha", "Sur", "P2", "1", "3")]
    third = [(*second[0][:3], "40", "1.5"), *second[1:-1], first[0]]
    snapshots = {"s1 +%2Bé.csv": first, "s2.csv": second, "s3.csv": third}
    results = []
    for size in (1, 8):
        base = workspace.new_run_folder(spark, "t").replace("file:", "")
        landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
        os.makedirs(landing)
        for i, (name, rows) in enumerate(snapshots.items()):
            _land(landing, i, name, rows, 1_700_000_000 + i)
        if size == 8:
            # A stop between writing the rows and making them current; the next run does the batch again.
            with monkeypatch.context() as patch:
                patch.setattr(incremental, "monthly_summary", None)
                with pytest.raises(Exception, match="NoneType"):
                    incremental.run_incremental_refresh(spark, landing, out, ckpt, size)
            assert incremental.recorded_changes(spark, out).count() == incremental.kept_sales(spark, out).count() == 0
        for _ in range(2):  # the second run has nothing to do
            incremental.run_incremental_refresh(spark, landing, out, ckpt, size)
        kept = incremental.kept_sales(spark, out)
        assert _sales(kept.collect()) == {(*r[:3], r[3], str(float(r[4]))) for r in third}
        assert incremental.kept_summary(spark, out).collect() == monthly_summary(kept).collect()
        results.append(_sales(incremental.recorded_changes(spark, out).collect()))
    expected, before = set(), []
    for name, rows in snapshots.items():
        for change, own, other in (("added", rows, before), ("removed", before, rows)):
            expected |= {(name, change, *r[:4], str(float(r[4]))) for r in set(own) - set(other)}
        before = rows
    assert results == [expected, expected]
