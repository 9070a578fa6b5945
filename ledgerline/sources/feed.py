"""The current sales snapshot as a table of text fields (one row per CSV data line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot stored as Parquet rows of text fields.

    The rows carry ``row_pos`` (load order), ``source_file`` and the sales
    fields as text; column pruning and filter pushdown reach the scan.
    """
    return spark.read.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
