"""Phrases whose words occur together more often than the words of each part would by chance.

Phrases are counted by fingerprint first: prefix polynomials over word hashes give the fingerprint of
every phrase of a slice of texts, and the shuffle adds up one number for each fingerprint.  A phrase
can be frequent only if its parts are, so longer phrases are fingerprinted only where shorter ones
were frequent.  Texts are read last, at one occurrence of each frequent fingerprint in a slice.  The
other occurrences are compared with it, and counts are added up by text, so phrases that share a
fingerprint stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import map_batches, stored
from gridcast.llm.key_filter import key_filter, passes
from gridcast.llm.words import Slice, joined, mix, slices

MAX_WORDS = 5
MIN_COUNT = 100
MOST_PHRASES = 2000
#: Parts that a language's phrases are ranked in first.
RANK_PARTS = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_IN_WORD = ~_BREAKS
_IN_WORD[list(b" \t")] = False


class _Phrases:
    """The words of a slice, and the fingerprints of its phrases."""

    def __init__(self, part: Slice, langs: list[str]):
        self.begin, self.end, first = part.words(_IN_WORD)
        text = np.repeat(np.arange(len(part)), np.diff(first))
        self.text = text
        self.piece = np.append(0, np.cumsum(_BREAKS[part.data]))[self.begin] + text
        code = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(langs)}
        self.lang = np.array([code[x] for x in langs], np.uint64)[text]
        self.hashes = part.spans(part.sums(folded=True), self.begin, self.end)

    def keys(self, size: int) -> np.ndarray:
        """The fingerprint of the `size` words from each word on."""
        at = np.arange(max(0, len(self.begin) - size + 1))
        return mix(joined(self.hashes, at, at + size) + self.lang[at])

    def within_pieces(self, size: int) -> np.ndarray:
        """Whether the `size` words from each word on lie in one piece."""
        n = max(0, len(self.begin) - size + 1)
        return self.piece[:n] == self.piece[size - 1:]


def _counter(sizes: tuple[int, ...], known: int = 0, frequent: Broadcast | None = None) -> Callable:
    """Counts fingerprints of phrases of some sizes, all parts of `known` words of which are frequent."""
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        langs = batch.column("lang").to_pylist()
        for part in slices(batch.column("text")):
            phrases = _Phrases(part, langs[part.first:part.first + len(part)])
            parts = passes(frequent, phrases.keys(known)) if frequent else None
            for size in sizes:
                held = phrases.within_pieces(size)
                for k in range(size - known + 1 if frequent else 0):
                    held = held & parts[k:k + len(held)]
                keys, n = np.unique(phrases.keys(size)[held], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["phrase", "n"])
    return count


def _frequent(texts: DataFrame, counter: Callable, min_count: int) -> DataFrame:
    counts = map_batches(texts, counter, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where(F.col("n") >= min_count).select("phrase"), "frequent-phrases")


def _same_text(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the bytes from a and from b on are equal, `length` of them."""
    ends = np.cumsum(length)
    step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length, length)
    differ = data[np.repeat(a, length) + step] != data[np.repeat(b, length) + step]
    return np.diff(np.append(0, np.append(0, np.cumsum(differ))[ends])) == 0


def _reader(frequent: Broadcast) -> Callable:
    """Reads the text of each phrase that passes the filter, with its count in the slice.

    A row without a phrase counts all words.
    """
    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        langs = batch.column("lang").to_pylist()
        for part in slices(batch.column("text")):
            own = langs[part.first:part.first + len(part)]
            phrases = _Phrases(part, own)
            raw = part.data.tobytes().lower()
            data = np.frombuffer(raw, np.uint8)
            of_text = np.bincount(phrases.text, minlength=len(part))
            rows = [(lang, None, 0, int(n)) for lang, n in zip(own, of_text)]
            for size in range(1, MAX_WORDS + 1):
                keys = phrases.keys(size)
                at = np.flatnonzero(phrases.within_pieces(size) & passes(frequent, keys))
                _, first, group = np.unique(keys[at], return_index=True, return_inverse=True)
                pointer = at[first][group]
                length = phrases.end[at + size - 1] - phrases.begin[at]
                same = length == length[first][group]
                same[same] = _same_text(data, phrases.begin[at[same]], phrases.begin[pointer[same]], length[same])
                found = np.concatenate([at[first], at[~same]])
                counts = np.concatenate([np.bincount(group[same], minlength=len(first)), np.ones((~same).sum(), int)])
                for k, n in zip(found.tolist(), counts.tolist()):
                    words = [raw[b:e] for b, e in zip(phrases.begin[k:k + size].tolist(), phrases.end[k:k + size].tolist())]
                    rows.append((own[phrases.text[k]], b" ".join(words).decode(), size, n))
            lang, phrase, size, n = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array(size, pa.int32()),
                 pa.array(n, pa.int64())], ["lang", "phrase", "size", "n"])
    return read


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase, size (its words) and n of every phrase of up to MAX_WORDS words that occurs often enough.

    A language's row without a phrase holds the number of all its words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = _frequent(texts, _counter((1,)), min_count)
    pairs = _frequent(texts, _counter((2,), 1, key_filter(words)), min_count)
    longer = _frequent(texts, _counter(tuple(range(3, MAX_WORDS + 1)), 2, key_filter(pairs)), min_count)
    chosen = key_filter(words.unionByName(pairs).unionByName(longer))
    counts = map_batches(texts, _reader(chosen), "lang string, phrase string, size int, n long")
    counts = counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return stored(counts.where(F.col("phrase").isNull() | (F.col("n") >= min_count)), "phrase-counts")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The `most` best phrases of two to five words of each language.

    Columns: lang, rank (from 1), phrase, a (its count), l and r (counts of its two parts), n (words of
    the language) and score, 1000 * a * n / (l * r) rounded down.  A phrase is cut where the score is
    lowest, at the first such place.  Phrases inside a longer one that occurs as often are left out.
    Ties go to the more frequent phrase, then to the first in byte order.

    `docs` needs lang and text; others are ignored.  A null text is empty, a null language is `und`.
    Repeated rows count as often as they occur.  A-Z are lower-cased; punctuation and line ends
    separate phrases.
    """
    counts = count_phrases(docs, min_count)
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    known = counts.where("phrase is not null").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")

    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), "
                   "i -> array_join(slice(words, i, k), ' '))))")
    covered = (candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = (candidates.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a"))

    cuts = (left.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("one"),
                    part(F.col("k") + 1, F.col("size") - F.col("k")).alias("two"))
            .join(known.select("lang", F.col("phrase").alias("one"), F.col("n").alias("l")), ["lang", "one"])
            .join(known.select("lang", F.col("phrase").alias("two"), F.col("n").alias("r")), ["lang", "two"])
            .join(counts.where("phrase is null").select("lang", "n"), "lang")
            .withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n"))
            .withColumn("below", exact("l") * exact("r"))
            .withColumn("score", F.expr("above div below")))
    best = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = some.where(F.col("rank") <= most).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
