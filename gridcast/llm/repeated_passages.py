"""Passages that stand in the corpus more than once: every byte of a repeated string of 200 bytes is removed.

Each string of 200 bytes has an anchor, the place in it whose next 100 bytes have the least hash.
Equal strings have equal anchors, so a string can only be repeated if the text at its anchor is.

1. Neighbouring strings with one anchor form a group.  Its core is the text that all its strings
   hold, its hull is all their text.
2. A group whose hull occurs twice is repeated as a whole.  One whose core occurs once is not
   repeated at all.
3. Where a core has several hulls, one group of each is split into smaller ones, which have longer
   cores and shorter hulls, until groups are single strings.

Hulls and cores are compared by hashes that are counted in the shuffle, so a passage that a third of
all documents share costs no task more than another one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import map_batches, only_result, stored
from gridcast.llm.key_filter import key_filter, passes
from gridcast.llm.words import Slice, mix, slices

#: Bytes of the strings that must not be repeated.
LENGTH = 200
#: Bytes of text that an anchor is chosen by.
ANCHOR = 100
#: Strings in a group after each split.
SPLITS = (16, 1)

KEYS = ["doc", "text_id"]
GROUPS = "doc long, text_id long, first long, last long, anchor long, core long, hull long"


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """The place of the least hash, the first one on ties, for each string of LENGTH bytes."""
    least, place, done, size = hashes, np.arange(len(hashes)), 1, LENGTH - ANCHOR + 1
    while done < size:
        step = min(done, size - done)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        done += step
    return place


def _groups(part: Slice) -> tuple[np.ndarray, ...]:
    """Groups of strings with one anchor: text, first and last start, anchor, core and hull."""
    none = np.zeros(0, np.int64)
    if len(part.data) < LENGTH:
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    sums, at = part.sums(), np.arange(len(part.data) - ANCHOR + 1)
    hashes = part.spans(sums, at, at + ANCHOR)
    anchor = _anchors(hashes)
    text = np.repeat(np.arange(len(part)), np.diff(part.starts))
    whole = text[:len(anchor)] == text[LENGTH - 1:]
    first = np.append(0, np.flatnonzero((anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])) + 1)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[whole[first]], last[whole[first]]
    anchor = anchor[first]
    return text[first], first, last, anchor, hashes[anchor], part.spans(sums, first, last + LENGTH)


def _rows(batch: pa.RecordBatch, part: Slice, text, first, last, anchor, core, hull) -> pa.RecordBatch:
    rows, start = pa.array(text + part.first), part.starts[text]
    as_long = lambda x: pa.array(x.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc").take(rows), batch.column("text_id").take(rows), pa.array(first - start), pa.array(last - start),
         pa.array(anchor - start), as_long(core), as_long(hull)], [*KEYS, "first", "last", "anchor", "core", "hull"])


def _cores(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batch.column("text")):
        core, n = np.unique(_groups(part)[4], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(core.view(np.int64)), pa.array(n)], ["core", "n"])


def _groups_of(wanted: Broadcast) -> Callable:
    """The groups whose core may be wanted."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch.column("text")):
            found = _groups(part)
            chosen = passes(wanted, found[4])
            yield _rows(batch, part, *(x[chosen] for x in found))
    return run


def _split(width: int) -> Callable:
    """Splits each row's `open` groups into groups of strings whose distance to the anchor is alike."""
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = batch.column("open")
        first, last, anchor = (lists.flatten().field(k).to_numpy() for k in range(3))
        of_row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        for part in slices(batch.column("text")):
            mine = np.flatnonzero((of_row >= part.first) & (of_row < part.first + len(part)))
            text = of_row[mine] - part.first
            start = part.starts[text]
            a, low, high = anchor[mine] + start, first[mine] + start, last[mine] + start
            near, far = (a - high) // width, (a - low) // width
            n = far - near + 1
            which = np.repeat(np.arange(len(mine)), n)
            block = near[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            text, a, low, high = text[which], a[which], low[which], high[which]
            nearest, farthest = a - block * width, a - block * width - width + 1
            low, high = np.maximum(low, farthest), np.minimum(high, nearest)
            sums = part.sums()
            core = mix(part.spans(sums, nearest, farthest + LENGTH) + block.astype(np.uint64))
            hull = mix(part.spans(sums, low, high + LENGTH) + ((a - low) * LENGTH + a - high).astype(np.uint64))
            yield _rows(batch, part, text, low, high, a, core, hull)
    return run


def _settle(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups that are repeated as a whole, and one of each hull whose core has several."""
    settled = only_result(_compare, groups, label="settled-groups")
    return settled.where("repeated").select(*KEYS, "first", "last"), settled.where("split")


def _compare(groups: DataFrame) -> DataFrame:
    groups = stored(groups.withColumn("row", F.monotonically_increasing_id()), "string-groups")
    hulls = stored(groups.groupBy("core", "hull").agg(F.count("*").alias("n"), F.min("row").alias("one")), "hulls")
    several = hulls.groupBy("core").agg((F.count("*") > 1).alias("several"))
    wanted = hulls.join(several, "core").where("several or n > 1")
    return (groups.join(wanted, ["core", "hull"])
            .select(*KEYS, "first", "last", "anchor", (F.col("n") > 1).alias("repeated"),
                    (F.col("several") & (F.col("row") == F.col("one"))).alias("split"))
            .where("repeated or split"))


def _with_text(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Texts that have found groups, and these as `open`; others don't reach the shuffle."""
    listed = stored(found.groupBy(*KEYS).agg(F.collect_list(F.struct("first", "last", "anchor")).alias("open")), "open-groups")
    wanted = key_filter(listed.select("text_id"))

    def choose(batch):
        yield batch.filter(pa.array(passes(wanted, batch.column("text_id").to_numpy().view(np.uint64))))

    some = map_batches(texts, choose, "doc long, text_id long, text string")
    return some.join(listed, KEYS)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(doc, text_id, first, last): starts of strings that also start elsewhere, as ranges."""
    cores = map_batches(texts, _cores, "core long, n long").groupBy("core").agg(F.sum("n").alias("n"))
    shared = key_filter(stored(cores.where("n > 1").select("core"), "shared-cores"))
    found, left = _settle(map_batches(texts, _groups_of(shared), GROUPS))
    for width in SPLITS:
        more, left = _settle(map_batches(_with_text(texts, left), _split(width), GROUPS))
        found = found.unionByName(more)
    return found


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lists = batch.column("spans")
    first, last = (lists.flatten().field(k).to_numpy() for k in range(2))
    of_row = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy())
    for part in slices(batch.column("text")):
        mine = np.flatnonzero((of_row >= part.first) & (of_row < part.first + len(part)))
        start = part.starts[of_row[mine] - part.first]
        change = np.zeros(len(part.data) + 1, np.int32)
        np.add.at(change, first[mine] + start, 1)
        np.add.at(change, last[mine] + start + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.zeros(len(gone) + 1, bool)
        edge[part.starts] = True
        low = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
        high = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
        offsets = np.searchsorted(low, part.starts)
        origin = np.repeat(part.starts[:-1], np.diff(offsets))
        spans = pa.StructArray.from_arrays([pa.array(low - origin), pa.array(high - origin)], ["start", "end"])
        kept = np.append(0, np.cumsum(~gone))[part.starts]
        left = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(part), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(part.data[~gone].tobytes())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").slice(part.first, len(part)), pa.array(np.diff(part.starts)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans), left.cast(pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed and kept of each document.

    `removed` lists the stretches (start, end) of UTF-8 bytes that lie in a string of LENGTH bytes
    which also starts anywhere else in the corpus, in the same document or another.  `kept` holds the
    other bytes; a cut can fall inside a character.

    `docs` needs doc_id (integer) and text; others are ignored.  A null text is empty.  Rows that
    repeat a text, with the same id or another, are repeats of each other.
    """
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(0)).alias("doc"), F.xxhash64("text").alias("text_id"), "text")
    spans = (repeated_spans(texts.select(*KEYS, "text")).groupBy(*KEYS)
             .agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    return map_batches(texts.join(spans, KEYS, "left"), _cut,
                       "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
