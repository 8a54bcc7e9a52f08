"""Periodic runs: stretches of a text whose words repeat with a fixed period, and the text without the repeats.

Periods of a few words are found by comparing words that far apart.  Longer ones come from string
synchronising sets at scales of 4, 8, 16, ... words: positions chosen by hashes of the words that
follow, so that equal surroundings choose equal positions.  Two chosen positions with the same words
after them propose their distance as a period, and the run is what equal words on both sides add.

A stretch that itself has a much smaller period offers no positions.  These stretches are known from
smaller scales; where two with the same repeating words touch, their offsets are the proposals.
So all runs are found, in time that grows with the text and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import map_batches
from gridcast.llm.words import mix, slices

#: Runs of fewer words are not reported.
SHORTEST = 12
#: The smallest scale; shorter periods than three times it are found by plain comparison.
FIRST_SCALE = 4

_NONE = np.uint64(2**64 - 1)
_LEFT, _RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def _scales(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from each position on, up to the longest text."""
    levels = [codes]
    while 1 << len(levels) <= longest:
        half, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(mix(last[:-half] * _LEFT + last[half:] * _RIGHT))
    return levels


def _equal_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, before: bool = False) -> np.ndarray:
    """How many words from a and from b on are equal, or how many before them; a < b."""
    n = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        size = 1 << k
        i, j = (a - n - size, b - n - size) if before else (a + n, b + n)
        inside = np.flatnonzero((i >= 0) & (j < len(levels[k])))
        same = inside[levels[k][i[inside]] == levels[k][j[inside]]]
        n[same] += size
    return n


def _window_least(x: np.ndarray, size: int) -> np.ndarray:
    """The least of each `size` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _inside(runs: np.ndarray, size: int, n: int) -> np.ndarray:
    """Positions whose next `size` words lie in a run of at most a third of that as period."""
    held = runs[(runs[:, 2] * 3 <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, held[:, 0], 1)
    np.add.at(change, held[:, 1] - size + 1, -1)
    return np.cumsum(change[:-1]) > 0


def _proposals(levels: list[np.ndarray], k: int, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods, from 3 to 6 times the scale, at which the same words follow twice."""
    size = 1 << k
    ids = np.where(_inside(runs, size, len(levels[k])), _NONE, levels[k])
    least = _window_least(ids, size + 1)
    chosen = (least != _NONE) & ((ids[:len(least)] == least) | (ids[size:] == least))
    at = np.flatnonzero(chosen[:len(levels[k + 1])])
    context = levels[k + 1][at]
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    for lag in range(1, len(at)):
        distance = at[lag:] - at[:-lag]
        near = np.flatnonzero((context[lag:] == context[:-lag]) & (distance < 6 * size))
        if not len(near):
            break
        near = near[distance[near] >= 3 * size]
        yield at[near], distance[near]

    # Where a stretch of small period r touches another one of the same words, the second repeats the
    # first at every distance that keeps the phase.
    powers = runs[(runs[:, 2] * 3 <= size) & (runs[:, 1] - runs[:, 0] >= 3 * size)]
    powers = powers[np.lexsort((powers[:, 0], powers[:, 2]))]
    for one, two in zip(powers, powers[1:]):
        r = one[2]
        if r != two[2] or two[0] > one[1]:
            continue
        phases = one[1] - r - np.arange(r)
        fits = phases[_equal_words(levels, phases, np.full(r, two[0])) >= r]
        if len(fits):
            most = min(6 * size - 1, one[1] - one[0], two[1] - two[0])
            periods = np.arange((two[0] - fits[0]) % r, most + 1, r)
            periods = periods[periods >= 3 * size]
            yield np.maximum(one[0], two[0] - periods), periods


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, smallest period) of all runs of at least two periods, and four words.

    `codes` are word hashes.  Texts are kept apart by codes that occur once; `longest` is the number
    of words of the longest text.
    """
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(3 * FIRST_SCALE, longest // 2 + 1)):
        same = np.flatnonzero(codes[period:] == codes[:-period])
        cut = np.flatnonzero(np.diff(same) != 1) + 1
        if len(same):
            start, last = same[np.append(0, cut)], same[np.append(cut - 1, len(same) - 1)]
            found.append(np.column_stack([start, last + 1 + period, np.full(len(start), period)]))
    runs = _smallest(np.concatenate(found))
    levels = _scales(codes, longest)
    k = FIRST_SCALE.bit_length() - 1
    while 6 << k <= longest:
        found = [runs]
        for at, period in _proposals(levels, k, runs):
            start = at - _equal_words(levels, at, at + period, before=True)
            end = at + period + _equal_words(levels, at, at + period)
            found.append(np.column_stack([start, end, period]))
        runs = _smallest(np.concatenate(found))
        k += 1
    return runs


def _smallest(runs: np.ndarray) -> np.ndarray:
    """Each stretch of at least two periods once, with its smallest period."""
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= 2 * runs[:, 2]) & (length >= FIRST_SCALE)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def _runs_of_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batch.column("text")):
        begin, end, first = part.words()
        words = np.diff(first)
        # One code that occurs nowhere else follows each text.
        place = np.arange(len(begin)) + np.repeat(np.arange(len(part)), words)
        codes = mix(np.arange(len(begin) + len(part), dtype=np.uint64) + np.uint64(1 << 63))
        codes[place] = part.spans(part.sums(), begin, end)
        runs = find_runs(codes, int(words.max(initial=0)))
        runs = runs[runs[:, 1] - runs[:, 0] >= SHORTEST]
        starts = first[:-1] + np.arange(len(part))
        text = np.searchsorted(starts, runs[:, 0], "right") - 1
        runs[:, :2] -= starts[text][:, None]

        collapsed, raw = [], part.data.tobytes()
        for k, (low, high) in enumerate(zip(part.starts[:-1], part.starts[1:])):
            kept = raw[low:high].split()
            mine = runs[np.searchsorted(text, k):np.searchsorted(text, k, "right")]
            if len(mine):
                change = np.zeros(len(kept) + 1, np.int64)
                np.add.at(change, mine[:, 0] + mine[:, 2], 1)
                np.add.at(change, mine[:, 1], -1)
                kept = [kept[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            collapsed.append(b" ".join(kept))
        offsets = np.searchsorted(text, np.arange(len(part) + 1))
        found = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").slice(part.first, len(part)), pa.array(words),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed of each document.

    `runs` lists every stretch of at least `SHORTEST` words and two periods that no neighbouring word
    extends: its first word (from 0), its length and its smallest period, by start, then period.
    `collapsed` is the text with only the first period of each run, its words joined by one space.

    `docs` needs doc_id (integer) and text; others are ignored.  Every row is taken by itself, also
    if its id is null or repeated.  A null or blank text has no words, no runs and an empty
    `collapsed`.  Memory grows with the longest text, by some 8 bytes a word for each power of two in
    its length.
    """
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), _runs_of_texts,
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document of `periodic_runs`: its longest run, and digests of all runs and of the text left.

    The longest run is the first one on ties.  A document without runs has nulls for it.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = found.withColumn("_longest", longest)
    length, period = F.col("_longest.length"), -F.col("_longest.short")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.back")).alias("start"),
        length.alias("length"), period.alias("period"),
        F.expr("_longest.length * 1000 div -_longest.short").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
