"""Shards that all have the corpus's mixture of sources, by proportional interleaving.

Rows are ranked in seeded random order within their source.  Sorted by rank over source size, the
sources are spread evenly over the whole order, so every stretch of it holds each source in
proportion.  Cutting the order into equal stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import RANK_RANGES, seeded_rank, stored


def interleave(rows: DataFrame, shards: int, group: str = "source", key: str = "doc_id",
               seed: int = 17) -> DataFrame:
    """Add `shard` (from 0) and `slot` (the place in it, from 0, without gaps) to each row.

    Row counts of shards differ by one at most.  A null group is a group of its own; rows with a
    null or repeated key are placed like any other.  Results agree between runs; rows that agree in
    all columns may change places.
    """
    rest = [F.col(c) for c in rows.columns if c != key]
    ranked = seeded_rank(rows, [group], [F.col(key), *rest], seed, key, "_rank")
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_size"))
    share = (F.col("_rank") + 0.5) / F.col("_size")
    placed = (ranked.join(sizes, F.col(group).eqNullSafe(F.col("_group"))).withColumn("_share", share)
              .withColumn("_part", F.floor(F.col("_share") * RANK_RANGES).cast("int")).drop("_rank", "_size", "_group"))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy()).alias("_all"))
    within = Window.partitionBy("_part").orderBy("_share", F.xxhash64(group, F.lit(seed)), group)
    place = F.col("_before") + F.row_number().over(within) - 1
    return (placed.join(starts, "_part").withColumn("_place", place)
            .withColumn("shard", F.expr(f"cast((({shards} * (_place + 1)) - 1) div _all as int)"))
            .withColumn("slot", F.expr(f"_place - (shard * _all) div {shards}"))
            .select(*rows.columns, "shard", "slot"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, source, size (UTF-8 bytes plus 1), text_crc32, shard and slot of each document.

    A null text counts as no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return interleave(stored(rows, "shard-rows"), shards)


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write the documents with all their columns, one folder per shard, in slot order."""
    placed = interleave(docs, shards)
    (placed.repartitionByRange(shards, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
