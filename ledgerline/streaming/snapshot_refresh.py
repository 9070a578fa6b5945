"""Streaming refresh over a landing folder of snapshot files.

Layout: every arrival is delivered into its own subfolder of the landing
folder, named by its numeric arrival id (other names get a hash of the
path as id), and keeps its file name
(``<landing>/<arrival id>/ventas_YYYYMMDD_0800.csv``); its landing time is
the file's modification time. A second delivery of a name therefore is a
new path the stream sees, and can be logged as a repeated name.

The stream carries file names only. ``foreachBatch`` then reads each
micro-batch's files as text, which Spark splits, so a file may be larger than
any task's memory. For each batch it

1. checks every file (header, field counts, numbers), all as DataFrame
   operations on its lines;
2. decides every arrival's status from the log of earlier batches plus the
   batch itself, in landing order;
3. writes the clean rows and monthly summary of the newest accepted file of
   the batch under ``runs/batch=<id>/``;
4. writes the rejected files with the reason (``bad_header``,
   ``bad_field_count``, ``bad_number``) under ``quarantine/batch_id=<id>/``;
5. writes the batch's log rows under ``log/batch_id=<id>/`` -- this write
   publishes the batch.

Outputs of a batch go to folders named by the batch id and are written in
overwrite mode, so a batch replayed after a failure writes the same files
again; earlier batches are read only through ``batch_id < id``. Statuses
therefore do not depend on how arrivals are split into batches or on
restarts, and a late file with an older name never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import SALES_COLUMNS
from ledgerline.operators.conform import conform_schema
from ledgerline.operators.reports import monthly_summary
from ledgerline.plans import snapshots
from ledgerline.sources import tables
from ledgerline.sources.landing import VALID, bound_rows, file_status, parse_lines

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LOG_SCHEMA = (
    "file_id bigint, file_name string, landed_at timestamp, status string, rows_read bigint, "
    "duplicates_removed bigint, null_rows_removed bigint, clean_rows bigint"
)


def _arrival(path: Column) -> list[Column]:
    """The arrival id and file name in a path: the folder's numeric name, or a 64-bit hash of the path."""
    parts = F.split(path, "/")
    return [F.coalesce(F.element_at(parts, -2).try_cast("bigint"), F.xxhash64(path)).alias("file_id"), F.element_at(parts, -1).alias("file_name")]


def landed_files(spark: SparkSession, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Arrivals (``file_id``, ``file_name``, ``landed_at``) and their lines (``file_id``, ``line_no``, ``text``).

    ``files`` has a ``path`` and ``modificationTime`` for each. ``line_no`` is 0
    for the first line of a file and 1 for all others.
    """
    arrivals = files.select(*_arrival(F.col("path")), F.col("modificationTime").alias("landed_at"))
    paths = [r["path"] for r in files.select("path").collect()]
    if not paths:
        return arrivals, spark.createDataFrame([], "file_id bigint, line_no int, text string")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(paths, lineSep="\n").select(
        _arrival(path)[0], F.monotonically_increasing_id().alias("at"), F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", "\r$", "").alias("text"))
    first = lines.where("block = 0").groupBy("file_id").agg(F.min("at").alias("first"))
    numbered = lines.join(first, "file_id", "left").select("file_id", F.when(F.col("at") == F.col("first"), 0).otherwise(1).alias("line_no"), "text")
    return arrivals, numbered


def _log_path(out: str) -> str:
    return f"{out.rstrip('/')}/log"


def _quarantine_path(out: str) -> str:
    return f"{out.rstrip('/')}/quarantine"


def _run_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/runs/batch={batch_id}"


QUARANTINE_SCHEMA = "file_id bigint, file_name string, landed_at timestamp, reason string"


def _init_log(spark: SparkSession, out: str) -> None:
    """Create the (empty) log and quarantine folders so that readers always find them."""
    for path, schema in ((_log_path(out), LOG_SCHEMA), (_quarantine_path(out), QUARANTINE_SCHEMA)):
        spark.createDataFrame([], schema + ", batch_id bigint").write.mode("append").partitionBy(
            "batch_id"
        ).parquet(path)


def read_log(spark: SparkSession, out: str, before_batch: int | None = None) -> DataFrame:
    """The arrival log written so far (with ``batch_id``), optionally only
    the batches before ``before_batch``."""
    log = spark.read.schema(LOG_SCHEMA + ", batch_id bigint").parquet(_log_path(out))
    if before_batch is not None:
        log = log.filter(F.col("batch_id") < before_batch)
    return log


@dataclass
class CheckedBatch:
    """The arrivals of a micro-batch with their status, and the lines of its files."""

    statuses: DataFrame
    parsed: DataFrame

    def accepted_rows(self) -> DataFrame:
        """Conformed rows of the accepted files, with ``file_id`` and ``file_name``."""
        accepted = self.statuses.filter(F.col("status") == snapshots.ACCEPTED).select("file_id", "file_name")
        return conform_schema(bound_rows(self.parsed).join(accepted, "file_id"), keep=("file_id", "file_name", "line_no"), strict=False)


@contextmanager
def checked_batch(spark: SparkSession, files: DataFrame, history: DataFrame) -> Iterator[CheckedBatch]:
    """Check the files of a micro-batch; ``history`` is the log of all earlier ones."""
    arrivals, lines = landed_files(spark, files)
    parsed = parse_lines(lines, copies=False).persist()
    checked = file_status(parsed, arrivals).select("file_id", F.col("status").alias("check"))
    earlier = history.select(
        "file_id", "file_name", "landed_at", F.when(F.col("status") == snapshots.ACCEPTED, F.lit(VALID)).otherwise(F.lit("earlier")).alias("check"),
        F.lit(False).alias("_new"))
    new = arrivals.join(checked, "file_id", "left").withColumn("_new", F.lit(True))
    # Everything logged by earlier batches comes first, whatever the file times of this batch say.
    statuses = snapshots.arrival_statuses(earlier.unionByName(new), order=("_new", "landed_at", "file_id"))
    statuses = statuses.filter(F.col("_new")).select("file_id", "file_name", "landed_at", "status", "check").persist()
    try:
        yield CheckedBatch(statuses, parsed)
    finally:
        parsed.unpersist()
        statuses.unpersist()


def process_batch(
    spark: SparkSession,
    files: DataFrame,
    batch_id: int,
    out: str,
    clean_table: str | None = None,
    summary_table: str | None = None,
) -> None:
    """Handle one micro-batch of landed files (see the module description)."""
    with checked_batch(spark, files, read_log(spark, out, before_batch=batch_id)) as batch:
        rows = batch.accepted_rows()
        counts = snapshots.per_file_counts(rows)
        is_accepted = F.col("status") == snapshots.ACCEPTED
        log = batch.statuses.join(counts, "file_id", "left").select(
            "file_id",
            "file_name",
            "landed_at",
            "status",
            *[
                F.when(is_accepted, F.coalesce(F.col(c), F.lit(0).cast("bigint"))).alias(c)
                for c in ("rows_read", "duplicates_removed", "null_rows_removed", "clean_rows")
            ],
        )
        newest = batch.statuses.filter(is_accepted).orderBy(F.desc("file_name")).limit(1).collect()
        run = _run_path(out, batch_id)
        if newest:
            chosen = rows.filter(F.col("file_id") == newest[0]["file_id"])
            clean = snapshots.clean_rows_per_file(chosen).select(*SALES_COLUMNS)
            clean.write.mode("overwrite").parquet(f"{run}/clean")
            clean_back = spark.read.parquet(f"{run}/clean")
            monthly_summary(clean_back).write.mode("overwrite").parquet(f"{run}/summary")
        quarantine = batch.statuses.filter(F.col("status") == snapshots.REJECTED).select(
            "file_id", "file_name", "landed_at", F.col("check").alias("reason")
        )
        quarantine.write.mode("overwrite").parquet(f"{_quarantine_path(out)}/batch_id={batch_id}")
        log.write.mode("overwrite").parquet(f"{_log_path(out)}/batch_id={batch_id}")
        if newest and clean_table:
            tables.point_table(spark, clean_table, f"{run}/clean")
        if newest and summary_table:
            tables.point_table(spark, summary_table, f"{run}/summary")


def watch_folder(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the files that land: their paths and times, without their contents."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(f"{landing.rstrip('/')}/*/*").select("path", "modificationTime")


def start_snapshot_refresh(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    clean_table: str | None = None,
    summary_table: str | None = None,
) -> StreamingQuery:
    """Start the refresh stream over ``landing`` (see the module description).

    ``checkpoint`` records which files each batch took; restarting with the
    same checkpoint resumes after the last committed batch without redoing
    or skipping files. ``available_now`` processes what has landed and stops;
    otherwise the stream keeps watching the folder.
    """
    _init_log(spark, out)
    stream = watch_folder(spark, landing, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch.sparkSession, batch, batch_id, out, clean_table, summary_table)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_snapshot_refresh(spark: SparkSession, landing: str, out: str, checkpoint: str, **kw) -> None:
    """Process every file landed so far, then stop."""
    query = start_snapshot_refresh(spark, landing, out, checkpoint, available_now=True, **kw)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _published_batch(spark: SparkSession, out: str):
    log = read_log(spark, out).filter(F.col("status") == snapshots.ACCEPTED)
    top = log.orderBy(F.desc("file_name")).limit(1).collect()
    return top[0]["batch_id"] if top else None


def published_summary(spark: SparkSession, out: str) -> DataFrame:
    """The published monthly summary (of the newest accepted file), in report
    order; empty if no file has been accepted."""
    batch = _published_batch(spark, out)
    if batch is None:
        return spark.createDataFrame([], "region string, anio int, mes int, total_ventas double")
    return spark.read.parquet(f"{_run_path(out, batch)}/summary").orderBy("region", "anio", "mes")


def published_clean_rows(spark: SparkSession, out: str) -> DataFrame:
    """The published clean sales rows (of the newest accepted file)."""
    batch = _published_batch(spark, out)
    if batch is None:
        return spark.createDataFrame(
            [], "fecha string, region string, producto string, cantidad bigint, precio_unitario double"
        )
    return spark.read.parquet(f"{_run_path(out, batch)}/clean")


def file_log(spark: SparkSession, out: str) -> DataFrame:
    """Per-arrival status and counts recorded by the stream."""
    return read_log(spark, out).drop("batch_id")


def quarantined_files(spark: SparkSession, out: str) -> DataFrame:
    """Rejected arrivals with the reason their file check gave; only batches
    that were published (have log rows) count."""
    rows = spark.read.schema(QUARANTINE_SCHEMA + ", batch_id bigint").parquet(_quarantine_path(out))
    published = read_log(spark, out).select("batch_id").distinct()
    return rows.join(published, "batch_id", "left_semi").drop("batch_id")


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m ledgerline.streaming.snapshot_refresh LANDING OUTPUT CHECKPOINT``."""
    import argparse

    parser = argparse.ArgumentParser(description="Publish the newest valid landed snapshot.")
    parser.add_argument("landing")
    parser.add_argument("output")
    parser.add_argument("checkpoint")
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--watch", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("ledgerline-snapshot-refresh").getOrCreate()
    query = start_snapshot_refresh(
        spark, args.landing, args.output, args.checkpoint, args.files_per_batch, available_now=not args.watch
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
