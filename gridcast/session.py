"""Session helpers: where jobs keep their durable output.

Jobs that must persist something (named tables, model stores, archives,
streaming checkpoints) write below one shared root.  On a cluster that root is
the folder the cluster names in ``spark.checkpoint.dir``; it must be visible to
every executor.  Only a local-mode session without that setting gets a private
folder of its own.
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_ROOT_NAME = "gridcast"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="gridcast-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the job root, e.g. ``work_path(spark, 'models', 'mlp')``."""
    return "/".join([checkpoint_root(spark), _ROOT_NAME, *parts])


def tasks_for(series: DataFrame, per_task: int) -> int:
    """How many tasks to spread work over that takes time by series (feeder_id), not by bytes.

    The same number for each core, so that none idles at the end; with many feeders, no task holds more
    than about `per_task`, so a lost task costs little.
    """
    cores = max(series.sparkSession.sparkContext.defaultParallelism, 1)
    return cores * max(1, -(-series.select("feeder_id").distinct().count() // (per_task * cores)))


_SHIPPED: set[str] = set()


def _package_zip() -> tuple[bytes, str]:
    """The gridcast package as zip bytes and a short content hash."""
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("gridcast", os.path.relpath(full, root))
                    zf.writestr(zipfile.ZipInfo(arc, (2020, 1, 1, 0, 0, 0)), open(full, "rb").read())
    data = buf.getvalue()
    return data, hashlib.sha1(data).hexdigest()[:12]


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers, once per Spark application.

    The package is zipped, written below the shared job root and added with
    `addPyFile`, so task closures refer to package functions by name instead
    of carrying their code.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    data, digest = _package_zip()
    path = work_path(spark, "code", f"gridcast-{digest}.zip")
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        out = fs.create(jpath, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(path)
    _SHIPPED.add(app)
