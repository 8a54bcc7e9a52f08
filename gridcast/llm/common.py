"""What the corpus operators share: scratch tables on the shared folder, seeded ranks and Arrow glue."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.session import ship_package, work_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash ranges that a group's rows are spread over before they are ranked.
RANK_RANGES = 4096
#: Rows that a worker's function gets at once; whole texts are long.
BATCH_ROWS = 1000

#: Scratch tables that the running step stored.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step's rows below the shared job folder and read them back.

    This cuts the lineage: an executor that is lost later costs no step before this one, and
    joins plan with the table's real size.  The files stay until the job folder is emptied, or until
    the `only_result` around this call ends.
    """
    path = work_path(df.sparkSession, "scratch", f"{label}-{uuid.uuid4().hex}")
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_result(step: Callable[..., DataFrame], *args, label: str) -> DataFrame:
    """Store what a step returns, and remove the tables that it stored on its way."""
    spark = SparkSession.active()
    token = _made.set(made := [])
    try:
        result = step(*args)
    finally:
        _made.reset(token)
    result = stored(result, label)
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def packed(df: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """The used columns and all others in one column `others`, and the columns that restore the rows.

    So a step may add columns of any name, whatever the table holds.
    """
    others = F.struct(F.lit(None).cast("int").alias(""), *[F.col(f"`{c}`") for c in df.columns if c not in used])
    back = [F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in df.columns]
    return df.select(*used, others.alias("others")), back


def numbered(df: DataFrame, label: str) -> DataFrame:
    """Stored rows with `_row`, a number of each row that is the same whenever they are read."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), label)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """Apply a function of one Arrow batch to all rows, BATCH_ROWS at once, with the package on the workers."""
    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                yield from function(batch.slice(first, BATCH_ROWS))

    return df.mapInArrow(run, schema)


def seeded_rank(df: DataFrame, group: list[str], order: list[Column], seed: int, key: str,
                name: str) -> DataFrame:
    """Add the 0-based rank of each row in its group, in seeded random order of `key`.

    A group's rows are dealt to hash ranges; ranks within a range add to the rows of the ranges
    before it.  So a group with a third of all rows is ranked by thousands of windows, not one.
    `order` breaks ties of the hash.
    """
    draw = F.xxhash64(F.col(key), F.lit(seed))
    dealt = df.withColumn("_draw", draw).withColumn(
        "_range", F.shiftright(F.col("_draw"), 52).cast("int") + F.lit(RANK_RANGES // 2))
    rows = dealt.groupBy(*group, "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
                         F.col("_range").alias("_r"),
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_range").orderBy("_draw", *order)
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (dealt.withColumn("_within", F.row_number().over(within) - 1)
            .join(starts, same)
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_draw", "_range", "_r", "_before", "_within", *[f"_g{i}" for i in range(len(group))]))
