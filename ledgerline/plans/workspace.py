"""Where jobs write: a run folder below the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    On a cluster this is shared storage every executor can reach. Without
    the setting a local session, as in tests, gets a fresh local folder,
    which is set as its checkpoint folder; on a cluster that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_id() -> str:
    """A new, sortable, unique name for one run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/ledgerline/{job}/{run_id()}"


def unique_table_name(prefix: str) -> str:
    """A catalog table name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def filesystem_for(path: str):
    """A pyarrow filesystem and the path within it, for local paths and URIs."""
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path[len("file:"):]
    return fs.LocalFileSystem(), path


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python on executors (workbook writing and reading)
    call this first. The package is zipped in memory once per application,
    written into the shared folder and added with ``addPyFile``; clusters
    that install the package on every node lose nothing but one small upload.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(root)))
    folder = f"{shared_folder(spark)}/ledgerline/lib/{run_id()}"
    filesystem, inner = filesystem_for(folder)
    filesystem.create_dir(inner, recursive=True)
    with filesystem.open_output_stream(f"{inner}/ledgerline.zip") as out:
        out.write(buf.getvalue())
    sc.addPyFile(f"{folder}/ledgerline.zip")
    _SHIPPED.add(sc.applicationId)
