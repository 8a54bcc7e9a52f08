"""Mix sources to target sizes: each source gives as many words as its weight asks for.

Documents are counted by their exact length.  All but a few documents' words of a source's budget are
shared over the lengths in proportion, so short and long documents have the same chance; what remains
is filled by bounded-knapsack dynamic programming over the lengths, which nearly always hits the
budget exactly.  Then each length's count is drawn in seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import WORD, seeded_rank, stored
from gridcast.session import ship_package

WEIGHTS = (5, 2, 1)
#: Size of the mix, as a share of the corpus.
TOTAL_SHARE = 1.5
#: No source gives more than this many times its size.
MOST_COPIES = 2
#: The dynamic programme fills budgets up to this many words; documents of each length in turn,
#: the longest first, bring a larger rest below it.
EXACT_BUDGET = 1 << 16


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words that each source gives; sources by code point, null last, take the weights in turn."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(order)}
    targets, budget = {}, TOTAL_SHARE * sum(sizes.values())
    while open_ := [s for s in order if s not in targets]:
        unit = budget / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > MOST_COPIES * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        for s in full:
            targets[s] = float(MOST_COPIES * sizes[s])
            budget -= targets[s]
    return targets


def fill_exactly(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length come nearest to the budget.

    Bit b of a state tells whether b words can be reached; the states before each step lead back.
    """
    taken, steps, reached = np.zeros(len(lengths), np.int64), [], 1
    mask = (1 << (2 * budget + 1)) - 1
    for k in np.argsort(-lengths, kind="stable"):
        left, pack = int(min(counts[k], 2 * budget // lengths[k])), 1
        while left > 0 and not reached >> budget & 1:
            size = min(pack, left)
            steps.append((k, size, reached))
            reached |= reached << int(lengths[k]) * size & mask
            left, pack = left - size, 2 * pack
    below = (reached & (1 << (budget + 1)) - 1).bit_length() - 1
    above = reached >> budget
    above = budget + (above & -above).bit_length() - 1 if above else below
    at = above if above - budget < budget - below else below
    for k, size, before in reversed(steps):
        if not before >> at & 1:
            at -= int(lengths[k]) * size
            taken[k] += size
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, target: float) -> tuple[int, np.ndarray]:
    """Whole copies of the source, and further documents of each length, that make up the target."""
    total = int((lengths * counts).sum())
    if total == 0:
        return 0, np.zeros(len(lengths), np.int64)
    copies, budget = divmod(round(target), total)
    # Shares are rounded along the lengths, so rounding adds or takes less than the longest document.
    order = np.argsort(lengths, kind="stable")
    share = max(0, budget - int(lengths.max())) / total
    taken = np.zeros(len(counts), np.int64)
    taken[order] = np.diff(np.floor(np.cumsum(counts[order]) * share + 0.5), prepend=0)
    budget -= int((taken * lengths).sum())
    for k in np.argsort(-lengths, kind="stable"):
        if budget <= EXACT_BUDGET:
            break
        if lengths[k]:
            more = min(int(counts[k] - taken[k]), (budget - EXACT_BUDGET // 2) // int(lengths[k]))
            taken[k] += more
            budget -= more * int(lengths[k])
    some = np.flatnonzero((lengths > 0) & (counts > taken))
    taken[some] += fill_exactly(lengths[some], (counts - taken)[some], max(0, budget))
    return copies, taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    copies, more = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), rows["target"].iloc[0])
    return rows[["source", "size", "source_size", "target"]].assign(copies=copies, more=more)


def mix_documents(docs: DataFrame, seed: int = 29, carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, source, size, source_size, target and copies of each document, and its `carried` columns.

    `docs` needs doc_id, source and text.  Size is the number of words (a null text has none); a
    null source is a source of its own.  Targets need one number per source on the driver, and one
    task fits a source by a row for each distinct length, never by its documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", F.col("source").cast("string"), words.alias("size"), *carried), "sizes")
    lengths = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    totals = {r.source: r.total for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()}
    targets = source_targets(totals)
    goal = spark.createDataFrame([(s, totals[s], targets[s]) for s in totals],
                                 "_source string, source_size long, target double")
    fitted = stored(
        lengths.join(goal, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").groupBy("source")
        .applyInPandas(_fit_source, "source string, size long, source_size long, target double, copies long, more long"),
        "fitted").withColumnsRenamed({"source": "_source", "size": "_size"})
    drawn = seeded_rank(sizes, ["source", "size"], [F.col("doc_id")], seed, "doc_id", "_rank")
    return (drawn.join(fitted, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
            .select("doc_id", "source", "size", "source_size", "target", *carried,
                    (F.col("copies") + (F.col("_rank") < F.col("more")).cast("long")).alias("copies")))
