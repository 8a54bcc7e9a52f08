"""Near-duplicate documents: MinHash bands propose pairs, full shingle sets confirm them.

1. Every text becomes its set of word shingles, a fingerprint of the whole set, and the minima of
   many universal hash functions over it.
2. Documents with equal sets form a class; one of them stands for it from here on.
3. Bands of minima are bucket keys.  Each document is paired with the `HUBS` smallest ids of its
   buckets, so a bucket makes rows in proportion to its size.
4. Pairs whose minima agree too rarely are set aside; the others are confirmed on full sets.
5. Links give components.  Buckets that had more documents than hubs and still hold more than one
   component are compared whole: the documents outside the largest component, in blocks, against
   the others, in slices.  So no pair that shares a bucket goes unlinked, and no task reads more
   than a block and a slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import map_batches, only_result, stored
from gridcast.llm.components import components
from gridcast.llm.words import mix, shingles, slices
from gridcast.session import ship_package

SHINGLE_WORDS = 5
#: Linked if the share of common shingles in all shingles of both is at least this many percent.
SIMILARITY = 75
#: A pair at the threshold misses every one of 32 bands of 4 minima with a chance of 5e-6.
BANDS, BAND_ROWS = 32, 4
#: A pair at the threshold has a smaller share of equal minima with a chance of about 1e-5.
LEAST_AGREEMENT = 0.58
HUBS = 4
#: Documents compared at once with the rest of their bucket.
BLOCK = 256
#: About as many other documents meet a block in one task.
SLICE = 1024

_SEEDS = np.random.default_rng(5381)
_FACTOR = _SEEDS.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _SEEDS.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


def _minima(values: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a set, in pieces that stay in cache."""
    x = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    for k in range(0, len(x), 512):
        np.minimum(least, (_FACTOR[:, None] * x[None, k:k + 512] + _SHIFT[:, None]).min(1), out=least)
    return least


def _text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for part in slices(texts):
        begin, end, first = part.words()
        hashes = part.spans(part.sums(folded=True), begin, end)
        for k in range(len(part)):
            yield shingles(hashes[first[k]:first[k + 1]], SHINGLE_WORDS)


def _sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes, sums, marks, minima = [], [], [], []
    for values in _text_sets(batch.column(1)):
        sizes.append(len(values))
        sums.append(values.sum(dtype=np.uint64))
        marks.append(np.bitwise_xor.reduce(mix(values)) if len(values) else np.uint64(0))
        minima.append(_minima(values).tobytes() if len(values) else None)
    as_long = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
    yield pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(sizes, pa.int64()), as_long(sums), as_long(marks),
         pa.array(minima, pa.binary())], ["doc_id", "n_shingles", "set_sum", "set_mark", "minima"])


def _full_sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sets = [values.view(np.int64) for values in _text_sets(batch.column(1))]
    ends = np.cumsum([0, *map(len, sets)])
    flat = pa.array(np.concatenate(sets)) if sets else pa.array([], pa.int64())
    yield pa.RecordBatch.from_arrays(
        [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
        ["doc_id", "shingles"])


def _bucket_rows(sketches: DataFrame) -> DataFrame:
    """(bucket, doc_id), one row for each band of each document."""
    width = 4 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.substring("minima", 1 + k * width, width), F.lit(k)) for k in range(BANDS)])
    return sketches.select("doc_id", F.explode(keys).alias("bucket"))


def _agreeing(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Keep pairs (u, v) of which enough minima (a, b) are equal."""
    a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(len(batch), -1)
            for c in ("a", "b"))
    yield batch.select(["u", "v"]).filter(pa.array((a == b).mean(1) >= LEAST_AGREEMENT))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (u, v) whose full sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
    other = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(one, "u").join(other, "v").withColumn("common", common)
            .where(F.col("common") * 100 >= SIMILARITY * (F.size("a") + F.size("b") - F.col("common")))
            .select("u", "v"))


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (cell, block, slice), a block's own documents first: link them to all that follow.

    Only the block's documents are held; for each other document, common shingles are counted
    through one sorted list of the block's shingles.
    """
    at, block, index = None, [], None
    for batch in batches:
        lists = batch.column("shingles")
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        keys = zip(*(batch.column(c).to_pylist() for c in ("cell", "block", "slice")))
        own, ids, groups = (batch.column(c).to_pylist() for c in ("own", "doc_id", "component"))
        us, vs = [], []
        for k, key in enumerate(keys):
            values = flat[ends[k]:ends[k + 1]]
            if key != at:
                at, block, index = key, [], None
            if own[k]:
                block.append((ids[k], groups[k], values.copy()))
                continue
            if index is None:
                if not block:
                    continue
                held = np.concatenate([b[2] for b in block])
                owner = np.repeat(np.arange(len(block)), [len(b[2]) for b in block])
                order = np.argsort(held, kind="stable")
                index = held[order], owner[order], np.array([len(b[2]) for b in block])
            low = np.searchsorted(index[0], values, "left")
            count = np.searchsorted(index[0], values, "right") - low
            hits = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            common = np.bincount(index[1][hits], minlength=len(block))
            near = common * 100 >= SIMILARITY * (index[2] + len(values) - common)
            for j in np.flatnonzero(near):
                if block[j][1] != groups[k]:
                    us.append(block[j][0])
                    vs.append(ids[k])
        yield pa.RecordBatch.from_arrays([pa.array(us, pa.int64()), pa.array(vs, pa.int64())], ["u", "v"])


def _rest_of_large_buckets(members: DataFrame, large: DataFrame, groups: DataFrame,
                           texts: DataFrame) -> DataFrame:
    """Links across components within the buckets that had more documents than hubs."""
    placed = stored(members.join(large, "bucket").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")), "large-buckets")
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = stored(sizes.groupBy("bucket").agg(
        F.max(F.struct("n", -F.col("component"))).alias("top"), F.count("*").alias("groups"))
        .where("groups > 1").select("bucket", (-F.col("top.col2")).alias("cell")), "main-groups")
    apart = stored(placed.join(main, "bucket").where("component != cell")
                   .select("cell", "doc_id", "component").distinct(), "apart")
    if apart.isEmpty():
        return apart.select(F.col("doc_id").alias("u"), F.col("doc_id").alias("v")).limit(0)
    blocks = apart.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    inside = placed.select(F.col("component").alias("cell"), "doc_id", "component").distinct()
    against = inside.unionByName(apart)
    slices_of = against.groupBy("cell").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    parts = stored(blocks.join(slices_of, "cell"), "blocks")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    dealt = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    others = (against.join(parts, "cell").withColumn("block", each("blocks"))
              .select("cell", "block", dealt("slices").alias("slice"), "doc_id", "component", F.lit(False).alias("own")))
    own = (apart.join(parts, "cell").withColumn("slice", each("slices"))
           .select("cell", dealt("blocks").alias("block"), "slice", "doc_id", "component", F.lit(True).alias("own")))
    needed = stored(inside.select("doc_id").unionByName(apart.select("doc_id")).distinct(), "needed")
    sets = stored(map_batches(texts.join(needed, "doc_id", "left_semi"), _full_sets,
                              "doc_id long, shingles array<long>"), "sets")
    rows = (own.unionByName(others).join(sets, "doc_id")
            .repartition("cell", "block", "slice").sortWithinPartitions("cell", "block", "slice", F.desc("own"), "doc_id"))
    return rows.mapInArrow(_compare_blocks, "u long, v long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    `docs` needs columns doc_id (integer) and text; others are ignored.  A null or blank text has
    no shingles and is linked with nothing.  component_id is the smallest doc_id that a chain of
    links reaches; kept is true for that document.  Rows without an id can't be linked: they keep a
    null component_id and are kept.  Rows that repeat an id count as one document.
    """
    ship_package(docs.sparkSession)
    return only_result(_near_duplicates, docs.select(F.col("doc_id").cast("long"), "text"), label="near-duplicates")


def _near_duplicates(texts: DataFrame) -> DataFrame:
    sketches = stored(map_batches(
        texts, _sketch, "doc_id long, n_shingles long, set_sum long, set_mark long, minima binary"), "sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_sum", "set_mark"]
    classes = stored(linkable.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "classes")
    copies = stored(linkable.select("doc_id", *same).join(classes, same).where("doc_id != first")
                    .select(F.col("doc_id").alias("u"), F.col("first").alias("v")), "copies")
    singles = linkable.join(copies.select(F.col("u").alias("doc_id")).distinct(), "doc_id", "left_anti")

    members = _bucket_rows(singles).distinct()
    order = Window.partitionBy("bucket").orderBy("doc_id")
    hubs = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= HUBS + 1)
    hubs = stored(hubs.withColumn("size", F.max("place").over(Window.partitionBy("bucket")))
                  .where("size > 1"), "hubs")
    first = hubs.where(F.col("place") <= HUBS).select("bucket", F.col("doc_id").alias("u"))
    pairs = (members.withColumnRenamed("doc_id", "v").join(first, "bucket").where("u < v")
             .select("u", "v").distinct())
    marks = singles.select("doc_id", "minima")
    compared = (pairs.join(marks.select(F.col("doc_id").alias("u"), F.col("minima").alias("a")), "u")
                .join(marks.select(F.col("doc_id").alias("v"), F.col("minima").alias("b")), "v"))
    likely = stored(map_batches(compared, _agreeing, "u long, v long"), "likely")
    needed = stored(likely.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "needed")
    sets = stored(map_batches(texts.join(needed, "doc_id", "left_semi"), _full_sets,
                              "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "sets")
    links = stored(_confirmed(likely, sets).unionByName(copies), "links")
    groups = components(links)

    large = hubs.where(F.col("place") == HUBS + 1).select("bucket")
    more = stored(_rest_of_large_buckets(members, large, groups, texts), "more-links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    found = sketches.select("doc_id", "n_shingles").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
