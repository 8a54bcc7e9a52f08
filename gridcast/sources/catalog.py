"""Persistent outputs: named tables, partitioned tables and latest-wins upserts.

Named tables live in a namespace created on first use with its location below
the job root, so a cluster writes them to shared storage.  Upserts keep a table
keyed by series and time current without rewriting it whole: an increment only
touches the partitions it names, which are read, merged with the increment under
a latest-wins rule and written back with dynamic partition overwrite.  The merge
is commutative and idempotent, so replaying an increment, or merging the same
rows in other batches, leaves the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.series import latest_per_key
from gridcast.session import checkpoint_root, work_path

DEFAULT_NAMESPACE = "gridcast"
_UNFINISHED, _TAKEN_IN = "_unfinished", "_TAKEN_IN"


def ensure_namespace(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> str:
    """Create the namespace when absent, located below the job root."""
    location = work_path(spark, "warehouse", f"{namespace}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    return namespace


def replace_table(df: DataFrame, name: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Materialise `df` as `namespace.name` in place of any earlier table, and scan it.

    The rows are written whole to a folder of their own before the name is switched to it.  So a job
    that is stopped leaves the earlier table, and results that scan an earlier version keep theirs.
    Earlier versions stay until the table's folder is emptied.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    full = f"`{namespace}`.`{name}`"
    location = work_path(spark, "warehouse", f"{namespace}.db", name, uuid.uuid4().hex)
    df.write.parquet(location)
    version = spark.read.parquet(location)
    if spark.catalog.tableExists(f"{namespace}.{name}") and spark.table(full).schema == version.schema:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(f"{namespace}.{name}", location, "parquet")
    spark.catalog.refreshTable(full)
    return spark.table(full)


def source_key(folder: str) -> str:
    """Short stable key of a landed-table folder, so each source keeps its own persistent tables."""
    import hashlib

    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _files(spark: SparkSession, path: str):
    """The file system of a path and the path as it takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _unfinished_merges(spark: SparkSession, path: str) -> list[str]:
    """Folders of merged rows that a stopped job wrote whole but may not have put in place."""
    fs, jpath = _files(spark, f"{path}/{_UNFINISHED}/*/_SUCCESS")
    found = [s.getPath().getParent().toString() for s in fs.globStatus(jpath) or []]
    return [folder for folder in found if not file_exists(spark, f"{folder}/{_TAKEN_IN}")]


def file_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _files(spark, path)
    return fs.exists(jpath)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _files(spark, path)
    if not fs.exists(jpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(jpath))


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def upsert_latest(
    incoming: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    partition_col: str,
) -> DataFrame:
    """Merge `incoming` into the partitioned Parquet table at `path`, latest `order` winning per key.

    Only the partitions present in the increment are read and rewritten; their names, one for each
    day or month, are collected so that the scan is pruned to them.  When
    the table exists, the merged rows are written beside it before the overwrite, so a job that is
    stopped at any point loses no row: the next merge takes them in again.  Returns the whole table as
    scanned afterwards.
    """
    spark = incoming.sparkSession
    checkpoint_root(spark)
    columns = list(dict.fromkeys([*keys, *payload, *order, partition_col]))
    incoming = incoming.select(*columns)
    schema = incoming.schema
    existing = read_if_exists(spark, path, schema)
    merged_input = incoming
    aside = f"{path}/{_UNFINISHED}/{uuid.uuid4().hex}"
    taken_in = _unfinished_merges(spark, path) if existing is not None else []
    if existing is not None:
        for left in taken_in:
            incoming = incoming.unionByName(spark.read.schema(schema).parquet(left))
        # The increment feeds both the list of touched partitions and the merge.
        incoming = incoming.persist()
        touched = [r[0] for r in incoming.select(partition_col).distinct().collect()]
        held = F.col(partition_col).isin([v for v in touched if v is not None])
        if None in touched:
            held = held | F.col(partition_col).isNull()
        merged_input = existing.select(*columns).where(held).unionByName(incoming)
    try:
        merged = latest_per_key(merged_input, keys, order, [c for c in columns if c not in keys and c not in order])
        merged = merged.select(*columns)
        if existing is not None:
            # The merge reads partitions it is about to replace, so it is written beside them first.
            # Should the job stop while they are replaced, the next merge finds their rows here.
            merged.write.parquet(aside)
            merged = spark.read.schema(schema).parquet(aside)
        # Contiguous ranges of (partition, key) per task: a few files per partition, and a
        # large partition still spreads over several tasks.
        (merged.repartitionByRange(partition_col, *keys)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col)
         .parquet(path))
        if existing is not None:
            _files(spark, aside)[0].delete(_files(spark, aside)[1], True)
        for left in taken_in:
            # Its rows are in place now, so later merges pass over it.
            fs, mark = _files(spark, f"{left}/{_TAKEN_IN}")
            fs.createNewFile(mark)
    finally:
        if existing is not None:
            incoming.unpersist()
    return spark.read.schema(schema).parquet(path).select(*columns)
