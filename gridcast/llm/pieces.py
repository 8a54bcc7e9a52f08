"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding.

A lattice holds every piece that matches somewhere in a string.  A forward Viterbi pass gives the
best score from the start to each position.  A search from the end backwards, ordered by its own
score plus that forward score, which is exact, meets complete segmentations best first.

No piece of the supported models runs on past a Latin letter into another kind of character, or into the
white-space mark.  So a text's lattice falls apart into short units, the scores of units add up, and
each distinct unit is searched once per worker.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import map_batches

SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
UNIT = re.compile(f"{SPACE}*[^{SPACE}{_LATIN}]*[{_LATIN}]*")
CROSSING = re.compile(f"[{_LATIN}][^{SPACE}{_LATIN}]|[^{SPACE}]{SPACE}")
#: Score of a byte that stands for part of a character without a piece.
BYTE_SCORE = -25.0
_CHANGES = pa.list_(pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("pieces", pa.list_(pa.int32()))])))
#: Units that a worker remembers.  When full, it keeps those met first: common ones come early.
UNITS_HELD, UNITS_KEPT = 400_000, 150_000


class PieceModel:
    """Pieces with their scores, from a model file of the sentencepiece library.

    A unigram model has log probabilities.  A BPE model has merge ranks instead; Zipf's law turns
    rank r into the score -log(1 + r).
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        usual = [k for k in range(len(self.pieces))
                 if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        scores = {k: model.get_score(k) for k in usual}
        if all(s == int(s) for s in scores.values()):
            scores = {k: -math.log(1 - s) for k, s in scores.items()}
        self.matches = ahocorasick.Automaton()
        for k, s in scores.items():
            self.matches.add_word(self.pieces[k], (len(self.pieces[k]), s, (k,)))
        self.matches.make_automaton()
        self.single = {p for p in self.matches if len(p) == 1}
        self.bytes = {int(p[3:5], 16): k for k, p in enumerate(self.pieces) if model.is_byte(k)}
        if crossing := next(filter(CROSSING.search, self.matches), None):
            raise ValueError(f"piece {crossing!r} joins what is segmented apart")
        self.raw = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace(SPACE, " ").encode() * (k in scores)
                    for k, p in enumerate(self.pieces)]

    def segmentations(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best segmentations of a string with their scores, best first."""
        edges = self.matches.iter(unit)
        if not self.single.issuperset(unit):
            edges = [*edges, *((k, (1, BYTE_SCORE * len(c.encode()), tuple(self.bytes[b] for b in c.encode())))
                               for k, c in enumerate(unit) if c not in self.single)]
            edges.sort()
        size = len(unit)
        best: list[float] = [0.0] + [-math.inf] * size
        into: list[list] = [[] for _ in best]
        for last, (length, score, ids) in edges:
            start = last + 1 - length
            total = best[start] + score
            into[last + 1].append((total, score, start, ids))
            if total > best[last + 1]:
                best[last + 1] = total
        # The pieces behind a place are a chain of links, which entries share; numbers settle ties.
        # A place is left n times at most: the n best segmentations end in the n best from there on.
        # Each entry leads to a segmentation with its total, so those below the n best totals met are left out.
        heap, done, number, left = [], [], 0, [n] * (size + 1)
        totals, least = [-math.inf] * (n - 1) + [best[size]], -math.inf
        entry = (-best[size], 0, size, 0.0, None)
        while entry:
            total, _, at, behind, link = entry
            entry = None
            if at == 0:
                path: list[int] = []
                while link:
                    ids, link = link
                    path += ids
                done.append((-total, tuple(path)))
                if len(done) == n:
                    break
            elif left[at]:
                left[at] -= 1
                for ahead, score, start, ids in into[at]:
                    ahead += behind
                    if ahead < least:
                        continue
                    number -= 1
                    other = (-ahead, number, start, behind + score, (ids, link))
                    if entry is None:
                        entry = other
                        continue
                    if other < entry:
                        entry, other = other, entry
                    heapq.heappush(heap, other)
                    if -other[0] > totals[0]:
                        totals[0] = -other[0]
                        totals.sort()
                        # Sums of the same scores in another order differ by less than this.
                        least = totals[0] - 1e-6
            # The best way on is mostly the best of all, and then needs no place in the heap.
            if heap and (entry is None or heap[0] < entry):
                entry = heapq.heapreplace(heap, entry) if entry else heapq.heappop(heap)
        return done

    def decode(self, ids: np.ndarray) -> str:
        """The text that pieces spell, without the space before the first."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace")[1:]


class UnitTable(dict):
    """Unit -> row of the lists of its best segmentations, filled as units are met."""

    def __init__(self, model: PieceModel, n: int):
        self.model, self.n = model, n
        self.again = lru_cache(10_000)(model.segmentations)
        self.ids: list[bytes] = []
        self.scores = np.full((UNITS_KEPT, n), -math.inf)

    def shrink(self) -> None:
        for unit in list(self)[UNITS_KEPT:]:
            del self[unit]
        self.ids = self.ids[:UNITS_KEPT]
        self.scores = self.scores[:UNITS_KEPT]

    def __missing__(self, unit: str) -> int:
        found = self.model.segmentations(unit, self.n)
        row = self[unit] = len(self.ids)
        self.ids.append(array('i', found[0][1]).tobytes())
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.full_like(self.scores, -math.inf)])
        self.scores[row, :len(found)] = [s for s, _ in found]
        return row

    def segment(self, text: str) -> tuple[bytes, list[float], list[list[dict]]]:
        """Piece ids of a whole text's best segmentation, the n best scores, and what the others change.

        Ids are kept for the best segmentation of a unit alone; the few units in which another
        segmentation of the text differs are searched again.
        """
        if not text:
            return b"", [0.0], []
        if len(self) > UNITS_HELD:
            self.shrink()
        units = UNIT.findall((SPACE + text.replace(" ", SPACE)))[:-1]
        rows = list(map(self.__getitem__, units))
        ids = list(map(self.ids.__getitem__, rows))
        best = best_sums(self.scores[rows], self.n)
        differ = {k for _, choices in best for k in choices}
        found = {k: self.again(units[k], self.n) for k in differ}
        starts = {k: sum(map(len, ids[:k])) // 4 for k in differ}
        changes = [[{"start": starts[k], "size": len(ids[k]) // 4, "pieces": found[k][choice][1]}
                    for k, choice in sorted(choices.items(), reverse=True)] for _, choices in best[1:]]
        return b"".join(ids), [s for s, _ in best], changes


def best_sums(scores: np.ndarray, n: int) -> list[tuple[float, dict[int, int]]]:
    """The n largest sums of one score from each row, whose scores fall from left to right.

    Each comes with the rows that don't give their first score, and which they give.  Only the n - 1 rows with the least loss from first to second choice can differ from the best.
    """
    best = float(scores[:, 0].sum())
    if n == 1:
        return [(best, {})]
    loss = scores[:, 0] - scores[:, 1]
    near = np.argpartition(loss, n - 2)[:n - 1] if len(loss) >= n else np.arange(len(loss))
    sums, choices = np.zeros(1), [{}]
    for k, row in zip(near.tolist(), scores[near]):
        total = (sums[:, None] + (row - row[0])).ravel()
        order = np.argsort(-total, kind="stable")[:n]
        sums = total[order]
        choices = [choices[j // n] | ({k: j % n} if j % n else {}) for j in order.tolist()]
    return [(best + float(s), c) for s, c in zip(sums, choices) if s > -math.inf]


@lru_cache(maxsize=2)
def _table(path: str, n: int) -> UnitTable:
    return UnitTable(PieceModel(path), n)


def encode_texts(docs: DataFrame, model: str | None = None, n: int = 3) -> DataFrame:
    """Add `pieces` (ids of the best segmentation), `scores` (of the n best) and `changes` to each row.

    `changes` has an entry for each segmentation after the best: the few stretches of `pieces` that
    differ, last first, with the pieces that stand there instead; `segmentation` applies them.
    `docs` needs a column text.  A null text has nulls in all three, an empty one no pieces and the
    score 0.  `model` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table = _table(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), n)
        found = [table.segment(t) if t is not None else None for t in batch.column("text").to_pylist()]
        flat = pa.array(np.frombuffer(b"".join(f[0] for f in found if f), np.int32))
        sizes = [len(f[0]) // 4 if f else 0 for f in found]
        missing = pa.array([f is None for f in found])
        ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
        pieces = pa.ListArray.from_arrays(ends, flat, mask=missing)
        scores = pa.array([f and f[1] for f in found], pa.list_(pa.float64()))
        changes = pa.array([f and f[2] for f in found], _CHANGES)
        yield pa.RecordBatch.from_arrays([*batch.columns, pieces, scores, changes],
                                         [*batch.schema.names, "pieces", "scores", "changes"])

    rows = docs.drop("pieces", "scores", "changes")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows, encode, f"{schema}, pieces array<int>, scores array<double>, "
                                     "changes array<array<struct<start: int, size: int, pieces: array<int>>>>")


def segmentation(k: int) -> Column:
    """Piece ids of the k-th best segmentation (from 1) of rows of `encode_texts`; null if there are fewer."""
    if k == 1:
        return F.col("pieces")

    def change(ids: Column, c: Column) -> Column:
        after = c["start"] + c["size"] + 1
        return F.concat(F.slice(ids, F.lit(1), c["start"]), c["pieces"], F.slice(ids, after, F.size(ids)))

    return F.aggregate(F.get("changes", F.lit(k - 2)), F.col("pieces"), change)


def decode_texts(rows: DataFrame, model: str | None = None) -> DataFrame:
    """Add `decoded`, the text that a row's pieces spell; null where pieces are null."""
    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table = _table(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 1)
        texts = [None if p.values is None else table.model.decode(p.values.to_numpy()) for p in batch.column("pieces")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows, decode, f"{schema}, decoded string")
