"""Incremental refresh: keep the sales table in step by applying only what changed.

Every accepted snapshot file (see ``snapshot_refresh`` for the landing layout
and the statuses) is compared with the accepted one before it. The sales that
it adds or removes are recorded and applied to the kept table. That table is
stored by month of sale, and a batch writes anew only the months that its
changes touch, together with their part of the monthly summary.

What is current is told by one small table, the manifest: for each month, the
batch that wrote it last. A batch first writes its changes and months into
folders of its own, and its manifest at the very end. So rows and summary
always change together, a batch that stopped in the middle has changed
nothing, and when it runs again it writes the same folders anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import SALES_COLUMNS, sale_month, sale_year
from ledgerline.operators.conform import SALES_SCHEMA
from ledgerline.operators.reports import monthly_summary
from ledgerline.plans import snapshots
from ledgerline.streaming.snapshot_refresh import checked_batch, watch_folder

ARRIVALS = "file_id bigint, file_name string, landed_at timestamp, status string, batch_id bigint"
MANIFEST = "month int, written_by bigint, batch_id bigint"
CHANGES = f"file_name string, change string, {SALES_SCHEMA}, batch_id bigint"
SUMMARY = "region string, anio int, mes int, total_ventas double"
ADDED, REMOVED = "added", "removed"


def _read(spark: SparkSession, out: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    rows = spark.read.schema(schema).parquet(f"{out}/{table}")
    return rows if before is None else rows.where(F.col("batch_id") < before)


def _current(spark: SparkSession, out: str, table: str, schema: str, before: int | None = None, months: list[int] | None = None) -> DataFrame:
    """The kept rows (or summary) as the newest manifest before a batch has them, with ``month``."""
    manifest = _read(spark, out, "manifest", MANIFEST, before)
    newest = manifest.agg(F.max("batch_id")).first()[0]
    written: dict[int, list[int]] = {}
    for r in manifest.where(F.col("batch_id") == newest).collect() if newest is not None else []:
        if months is None or r["month"] in months:
            written.setdefault(r["written_by"], []).append(r["month"])
    parts = [spark.read.schema(f"{schema}, month int").parquet(f"{out}/{table}/written_by={batch}").where(F.col("month").isin(own))
             for batch, own in written.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], f"{schema}, month int")


def sale_changes(rows: DataFrame, kept: DataFrame, names: list[str]) -> DataFrame:
    """What each of the snapshots ``names`` adds to and removes from the one before; ``kept`` comes before the first.

    ``rows`` has the clean sales of all snapshots with their ``file_name``. All
    are compared at once: a sale meets itself, and the snapshots that have it
    show where it came and went.
    """
    number = F.array_position(F.array(*map(F.lit, names)), F.col("file_name")).cast("int")
    every = rows.select(*SALES_COLUMNS, number.alias("n")).unionByName(kept.select(*SALES_COLUMNS, F.lit(0).alias("n")))
    seen = every.groupBy(*SALES_COLUMNS).agg(F.collect_set("n").alias("seen"))
    differs = F.filter(F.sequence(F.lit(1), F.lit(len(names))), lambda n: F.array_contains("seen", n) != F.array_contains("seen", n - 1))
    found = seen.withColumn("n", F.explode(differs))
    return found.select(F.get(F.array(*map(F.lit, names)), F.col("n") - 1).alias("file_name"),
                        F.when(F.array_contains("seen", F.col("n")), ADDED).otherwise(REMOVED).alias("change"), *SALES_COLUMNS)


def process_batch(spark: SparkSession, files: DataFrame, batch_id: int, out: str) -> None:
    """Record and apply the changes of one micro-batch of landed files."""
    with checked_batch(spark, files, _read(spark, out, "arrivals", ARRIVALS, batch_id)) as batch:
        accepted = batch.statuses.where(F.col("status") == snapshots.ACCEPTED)
        names = sorted(r["file_name"] for r in accepted.select("file_name").collect())
        if names:
            rows = snapshots.clean_rows_per_file(batch.accepted_rows())
            changes = sale_changes(rows, _current(spark, out, "clean", SALES_SCHEMA, batch_id), names)
            changes.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
        batch.statuses.select("file_id", "file_name", "landed_at", "status").write.mode("overwrite").parquet(f"{out}/arrivals/batch_id={batch_id}")
    if names:
        _apply(spark, out, batch_id)


def _apply(spark: SparkSession, out: str, batch_id: int) -> None:
    """Write the months that the batch's changes touch, then the manifest."""
    changes = _read(spark, out, "changes", CHANGES).where(F.col("batch_id") == batch_id)
    month = F.coalesce(sale_year("fecha") * 100 + sale_month("fecha"), F.lit(0))  # 0 holds the sales without a date
    last = changes.groupBy(*SALES_COLUMNS).agg(F.max_by("change", "file_name").alias("change")).withColumn("month", month)
    touched = [r["month"] for r in last.select("month").distinct().collect()]
    before = _current(spark, out, "clean", SALES_SCHEMA, batch_id, touched)
    after = before.join(last.select(*SALES_COLUMNS), list(SALES_COLUMNS), "left_anti").unionByName(last.where(F.col("change") == ADDED).drop("change"))
    written = f"written_by={batch_id}"
    after.write.mode("overwrite").partitionBy("month").parquet(f"{out}/clean/{written}")
    clean = spark.read.schema(f"{SALES_SCHEMA}, month int").parquet(f"{out}/clean/{written}")
    summary = monthly_summary(clean).withColumn("month", F.coalesce(F.col("anio") * 100 + F.col("mes"), F.lit(0)))
    summary.write.mode("overwrite").partitionBy("month").parquet(f"{out}/summary/{written}")
    manifest = _read(spark, out, "manifest", MANIFEST, batch_id)
    newest = manifest.agg(F.max("batch_id")).first()[0]
    stays = manifest.where((F.col("batch_id") == newest) & ~F.col("month").isin(touched)).select("month", "written_by")
    fresh = spark.createDataFrame([(m, batch_id) for m in touched], "month int, written_by bigint")
    stays.unionByName(fresh).coalesce(1).write.mode("overwrite").parquet(f"{out}/manifest/batch_id={batch_id}")


def run_incremental_refresh(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 8) -> None:
    """Apply every file that has landed since the last run with this ``checkpoint``, then stop.

    How files fall into batches doesn't change the result, and a run that was
    stopped is resumed by the next one.
    """
    out = out.rstrip("/")
    for table, schema in (("arrivals", ARRIVALS), ("manifest", MANIFEST), ("changes", CHANGES)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(f"{out}/{table}")
    stream = watch_folder(spark, landing, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
    query = stream.foreachBatch(lambda files, batch_id: process_batch(files.sparkSession, files, batch_id, out)).trigger(availableNow=True).start()
    query.awaitTermination()


def recorded_changes(spark: SparkSession, out: str) -> DataFrame:
    """Every sale that a snapshot added or removed, in all batches that took effect."""
    done = _read(spark, out, "manifest", MANIFEST).select("batch_id").distinct()
    return _read(spark, out, "changes", CHANGES).join(done, "batch_id", "left_semi").drop("batch_id")


def kept_sales(spark: SparkSession, out: str) -> DataFrame:
    """The kept clean sales; they equal those of the newest accepted snapshot."""
    return _current(spark, out, "clean", SALES_SCHEMA).select(*SALES_COLUMNS)


def kept_summary(spark: SparkSession, out: str) -> DataFrame:
    """The monthly summary of the kept sales, in report order."""
    return _current(spark, out, "summary", SUMMARY).drop("month").orderBy("region", "anio", "mes")
