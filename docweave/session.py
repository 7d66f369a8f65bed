"""Where jobs keep their state: the shared folder named by ``spark.checkpoint.dir``.

Streaming checkpoints, index snapshots and lineage cuts all live below that
folder, so every executor (and a restarted driver) sees them.  The folder is
read from the session; the library never invents one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def store_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the store root."""
    return f"{store_root(spark)}/docweave/{job}/{uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Settings for what runs inside; the session's own return afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_batches(spark: SparkSession):
    """Python functions that run inside get 500 rows at a time.

    By default they get 10,000, which for rows with file contents, parser output or vectors
    is much memory in each of the several Python workers that a task has.
    """
    return session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500})


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``docweave`` importable by Python workers, once per Spark application.

    Pandas UDFs and grouped maps defined in this package are unpickled on the
    executors, which therefore need the package.  It is zipped from the
    installed sources into the store root and registered with ``addPyFile``.
    """
    import hashlib
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    digest = hashlib.sha256()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in sorted(os.walk(here)):
            for name in sorted(names):
                if not name.endswith(".py"):
                    continue
                full = os.path.join(folder, name)
                arc = os.path.join("docweave", os.path.relpath(full, here))
                with open(full, "rb") as fh:
                    data = fh.read()
                digest.update(arc.encode() + data)
                zf.writestr(arc, data)
    target_dir = f"{store_root(spark)}/docweave/_package"
    target = f"{target_dir}/docweave-{digest.hexdigest()[:16]}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(buf.getvalue()))
        finally:
            out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
