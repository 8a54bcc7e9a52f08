"""Quality rules: repeated text within a document, and lines that many documents of a source share.

A line that stands in many different documents of one source (a licence note, a menu) says nothing
about any of them.  It is removed, and a document of which little remains is rejected.  Documents
that are copies of each other also share their lines, so each group of near duplicates counts as one
document of a line: removing copies is the work of deduplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import map_batches, numbered, only_result, packed, stored
from gridcast.llm.near_duplicates import near_duplicates
from gridcast.llm.words import Slice, joined, mix, slices, windows

MIN_WORDS = 20
#: Words in repeated 8-word windows, in percent of all words, above which a document fails.
MAX_REPEATED = 30
REPEAT_WINDOW = 8
#: A line in more than this share of a source's documents is removed, and in more than this many;
#: copies count as one document.
MAX_LINE_SHARE, MAX_LINE_DOCUMENTS = 0.01, 50
#: A document is rejected if less than this share of its words remains.
LEAST_LEFT = 0.3

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"[#*$%&|<>]"[1:-1])] = True
STATS = ("doc_id long, text_id long, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
         "n_repeat_words long, lines array<struct<line: long, words: long>>")


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[first])


def _first_of_kind(keys: np.ndarray) -> np.ndarray:
    """The rows that hold a key for the first time."""
    return np.unique(keys, return_index=True)[1]


def _repeated(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words lie in a window that their text holds twice or more."""
    keys = windows(hashes, REPEAT_WINDOW)
    whole = np.flatnonzero(text[:len(keys)] == text[REPEAT_WINDOW - 1:])
    keys = mix(keys[whole] + text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    equal = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    found = np.zeros(len(keys), bool)
    found[order[equal]] = found[order[equal + 1]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, whole[found], 1)
    np.add.at(change, whole[found] + REPEAT_WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def _lines(part: Slice, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that have a word: where each begins and ends, its first word and the one after its last."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.union1d(part.starts[:-1], breaks + 1)
    of_word = np.searchsorted(starts, begin, "right") - 1
    line, first = np.unique(of_word, return_index=True)
    ends = np.append(breaks, len(part.data))
    ends = ends[np.searchsorted(ends, starts[line])]
    text_end = part.starts[np.searchsorted(part.starts, starts[line], "right")]
    return starts[line], np.minimum(ends, text_end), first, np.append(first[1:], len(begin))


def _stats(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batch.column("text")):
        begin, end, first = part.words()
        text = np.repeat(np.arange(len(part)), np.diff(first))
        exact = part.sums()
        words = part.spans(exact, begin, end)
        inside = np.zeros(len(part.data) + 1, np.int8)
        inside[begin] += 1
        inside[end] -= 1
        chars = (np.cumsum(inside[:-1]) > 0) & (part.data & 0xC0 != 0x80)

        low, high, line_first, line_end = _lines(part, begin)
        line_text = text[line_first]
        salt = line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        distinct = _first_of_kind(mix(part.spans(exact, low, high) + salt))
        lines = np.bincount(line_text, minlength=len(part))
        repeats = lines - np.bincount(line_text[distinct], minlength=len(part))

        kinds = joined(part.spans(part.sums(folded=True), begin, end), line_first, line_end)
        _, kept, kind = np.unique(mix(kinds + salt), return_index=True, return_inverse=True)
        in_line = np.bincount(kind, line_end - line_first, minlength=len(kept)).astype(np.int64)
        by_text = np.argsort(line_text[kept], kind="stable")
        counts = np.bincount(line_text[kept], minlength=len(part))
        offsets = np.concatenate([[0], np.cumsum(counts)])

        rows = batch.slice(part.first, len(part))
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), rows.column("text_id"), rows.column("source"), pa.array(np.diff(first)),
            pa.array(_per_text(chars, part.starts)), pa.array(_per_text(_SYMBOLS[part.data], part.starts)),
            pa.array(repeats), pa.array(_per_text(_repeated(words, text), first)),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(kinds[kept[by_text]].view(np.int64)), pa.array(in_line[by_text])], ["line", "words"])),
        ], ["doc_id", "text_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "lines"])


def common_lines(lines: DataFrame) -> DataFrame:
    """(source, line) of the lines above the limits.

    `lines` has a row (source, line, group) for each document and distinct line; a group is a set of
    copies.  Rows are made distinct first, spread over the groups, so a line that a third of all
    documents share is not counted by one task.
    """
    documents = lines.select("source", "group").distinct().groupBy("source").agg(F.count("*").alias("documents"))
    return (lines.select("source", "line", "group").distinct().groupBy("source", "line").agg(F.count("*").alias("n"))
            .where(F.col("n") > MAX_LINE_DOCUMENTS).join(documents, "source")
            .where(F.col("n") > MAX_LINE_SHARE * F.col("documents")).select("source", "line"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, the lines to remove and the verdict.

    `docs` needs doc_id (integer), source and text; others are ignored.  A null text has no words
    and fails; a null source is a source of its own.  Columns: doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, n_removed_words, removed_lines (hashes of
    normalised lines), kept.
    """
    return only_result(_judge, docs.select("doc_id", "source", "text"), label="quality")


def _judge(docs: DataFrame) -> DataFrame:
    doc = F.col("doc_id").cast("long")
    texts = docs.select(doc.alias("doc_id"), F.coalesce(doc, F.xxhash64("text")).alias("text_id"),
                        F.coalesce(F.col("source").cast("string"), F.lit("\0")).alias("source"), "text")
    stats = stored(map_batches(texts, _stats, STATS).withColumn("row", F.monotonically_increasing_id()), "text-stats")
    copies = stored(near_duplicates(texts.select(F.col("text_id").alias("doc_id"), "text")).where("not kept")
                    .select(F.col("doc_id").alias("text_id"), "component_id").distinct(), "copy-groups")
    grouped = stats.join(copies, "text_id", "left").withColumn("group", F.coalesce("component_id", "text_id"))
    common = stored(common_lines(grouped.select("source", "group", F.inline("lines"))), "common-lines")
    lines = stats.select("row", "source", F.inline("lines"))
    removed = (lines.join(common, ["source", "line"]).groupBy("row")
               .agg(F.sum("words").alias("n_removed_words"), F.collect_set("line").alias("removed_lines")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    return (stats.drop("lines", "text_id", "source").join(removed, "row", "left")
            .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= LEAST_LEFT * F.col("n_words"))).drop("row"))


def _without_lines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts, removed = batch.column("text").to_pylist(), batch.column("removed_lines").to_pylist()
    for part in slices(batch.column("text")):
        begin, end, _ = part.words()
        low, high, first, last = _lines(part, begin)
        kinds = joined(part.spans(part.sums(folded=True), begin, end), first, last).view(np.int64)
        of_text = np.searchsorted(part.starts, low, "right") - 1
        for k in np.flatnonzero([bool(x) for x in removed[part.first:part.first + len(part)]]):
            mine = np.flatnonzero(of_text == k)
            gone = mine[np.isin(kinds[mine], removed[part.first + k])]
            raw = part.data[part.starts[k]:part.starts[k + 1]]
            keep = np.ones(len(raw), bool)
            for a, b in zip(low[gone] - part.starts[k], high[gone] - part.starts[k]):
                keep[a:b + 1] = False
            texts[part.first + k] = raw[keep].tobytes().decode()
    at = batch.schema.get_field_index("text")
    columns = [*batch.columns]
    columns[at] = pa.array(texts, batch.schema.field(at).type)
    yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).drop_columns(["removed_lines"])


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, their texts without the removed lines.

    Every row is judged by itself, also if its doc_id is null or repeated.  Other columns may have any name.
    """
    rows, columns = packed(docs, ("source", "text"))
    rows = numbered(rows, "quality-input")
    verdicts = judge_documents(rows.withColumn("doc_id", F.col("_row"))).where("kept")
    passed = rows.join(verdicts.select(F.col("doc_id").alias("_row"), "removed_lines"), "_row").drop("_row")
    return map_batches(passed, _without_lines, passed.drop("removed_lines").schema).select(*columns)
