"""Toxic documents by a chain of linear models, one for each label.

The chain goes through the labels in order.  Each model sees the text's features and the
probabilities that the models before it gave.  In training those come from models that did not see
the document, so a later model learns how far an earlier one can be trusted on new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridcast.llm.common import map_batches, stored
from gridcast.llm.words import Slice, slices

#: Labelled documents that the chain is trained on, those with the lowest hash of doc_id.
TRAINING_ROWS = 10_000
#: Features for each label, those that tell it best, from at least LEAST_ROWS documents.
FEATURES_PER_LABEL = 800
LEAST_ROWS = 4
FOLDS = 3
BUCKETS = 1 << 22
#: Word beginnings of so many bytes are features too: inflected forms share them.
STEMS = (4, 5, 6)


def _features(texts: pa.Array) -> Iterator[tuple[Slice, np.ndarray, np.ndarray]]:
    """Each slice with the text of each feature (from 0) and the feature's bucket."""
    for part in slices(texts):
        begin, end, first = part.words()
        text = np.repeat(np.arange(len(part)), np.diff(first))
        sums = part.sums(folded=True)
        kinds = [part.spans(sums, begin, end)]
        kinds += [part.spans(sums, begin, np.minimum(begin + size, end)) + np.uint64(size) for size in STEMS]
        yield part, np.tile(text, len(kinds)), (np.concatenate(kinds) % np.uint64(BUCKETS)).astype(np.int32)


def _distinct_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part, text, bucket in _features(batch.column("text")):
        pairs = np.unique(text.astype(np.int64) * BUCKETS + bucket)
        ids = batch.column("doc_id").take(pa.array(part.first + pairs // BUCKETS))
        yield pa.RecordBatch.from_arrays([ids, pa.array(pairs % BUCKETS)], ["doc_id", "feature"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray, label: np.ndarray, width: int,
                 steps: int = 300, rate: float = 0.5, penalty: float = 1e-4) -> np.ndarray:
    """Weights of the binary features at (rows, columns), of the earlier probabilities, and the bias."""
    inputs = np.column_stack([earlier, np.ones(len(label))])
    weights, dense = np.zeros(width), np.zeros(inputs.shape[1])
    size = np.zeros(width + len(dense))
    for _ in range(steps):  # gradient descent with a step size for each weight
        margin = np.bincount(rows, weights[columns], len(label)) + inputs @ dense
        error = (_sigmoid(margin) - label) / len(label)
        slope = np.concatenate([np.bincount(columns, error[rows], width) + penalty * weights, inputs.T @ error])
        size += slope**2
        change = rate * slope / np.sqrt(size + 1e-12)
        weights, dense = weights - change[:width], dense - change[width:]
    return np.concatenate([weights, dense])


@dataclass
class Chain:
    """Buckets of the chosen features (sorted), and for each label its weights."""

    labels: list[str]
    buckets: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """Probability of each label (columns) for n documents that have the given features."""
        found = np.zeros((n, 0))
        for weights in self.weights:
            own, dense = weights[:len(self.buckets)], weights[len(self.buckets):]
            margin = np.bincount(rows, own[columns], n) + found @ dense[:-1] + dense[-1]
            found = np.column_stack([found, _sigmoid(margin)])
        return found


def fit_chain(docs: DataFrame, labels: DataFrame, names: list[str]) -> Chain:
    """Train on a bounded sample of labelled documents; `labels` has doc_id and a 0/1 column per name."""
    known = labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in names]).dropna().dropDuplicates(["doc_id"])
    sample = stored(known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "toxicity-sample")
    truth = sample.toPandas().sort_values("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(sample, "doc_id", "left_semi")
    features = stored(map_batches(texts, _distinct_features, "doc_id long, feature long"), "toxicity-features")
    counts = features.join(sample, "doc_id").groupBy("feature").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in names]).where(F.col("n") >= LEAST_ROWS)
    chosen: set[int] = set()
    for name in names:
        share = float(truth[name].mean()) if len(truth) else 0.0
        surprise = (F.col(name) - F.col("n") * share) ** 2 / F.col("n")
        best = counts.orderBy(F.desc(surprise), "feature").limit(FEATURES_PER_LABEL).select("feature")
        chosen |= {r.feature for r in best.collect()}
    buckets = np.array(sorted(chosen), np.int64)
    picked = docs.sparkSession.createDataFrame([(int(b),) for b in buckets], "feature long")
    used = features.join(picked, "feature").distinct().groupBy("feature").agg(F.collect_list("doc_id").alias("docs")).toPandas()
    columns = np.repeat(np.searchsorted(buckets, used["feature"].to_numpy()), used["docs"].map(len)).astype(np.int32)
    rows = np.concatenate([np.searchsorted(truth["doc_id"].to_numpy(), d) for d in used["docs"]] or [columns]).astype(np.int32)

    fold, earlier, weights = np.arange(len(truth)) % FOLDS, np.zeros((len(truth), 0)), []
    for name in names:
        label, held_out = truth[name].to_numpy(), np.zeros(len(truth))
        weights.append(fit_logistic(rows, columns, earlier, label, len(buckets)))
        for k in range(FOLDS) if name != names[-1] else ():
            inside = fold[rows] != k
            place = np.cumsum(fold != k) - 1
            part = fit_logistic(place[rows[inside]], columns[inside], earlier[fold != k], label[fold != k], len(buckets))
            margin = np.bincount(rows, part[columns], len(truth)) + np.column_stack([earlier, np.ones(len(truth))]) @ part[len(buckets):]
            held_out[fold == k] = _sigmoid(margin)[fold == k]
        earlier = np.column_stack([earlier, held_out])
    return Chain(names, buckets, weights)


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add `p_<label>` for each label of the chain; whole texts count, a null one as empty."""
    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        place = np.full(BUCKETS, -1, np.int16)
        place[chain.buckets] = np.arange(len(chain.buckets))
        found = [np.zeros((0, len(chain.labels)))]
        for part, text, bucket in _features(batch.column("text")):
            column = place[bucket]
            hit = np.flatnonzero(column >= 0)
            pairs = np.unique(text[hit].astype(np.int64) * BUCKETS + column[hit])
            found.append(chain.probabilities(pairs // BUCKETS, pairs % BUCKETS, len(part)))
        scores = [pa.array(c) for c in np.concatenate(found).T]
        yield pa.RecordBatch.from_arrays([*batch.columns, *scores], [*batch.schema.names, *added])

    added = [f"p_{name}" for name in chain.labels]
    rows = docs.drop(*added)
    return map_batches(rows, score, StructType([*rows.schema, *[StructField(c, DoubleType()) for c in added]]))


def find_toxic(docs: DataFrame, labels: DataFrame, names: tuple[str, ...] = ("quality", "toxic")) -> DataFrame:
    """All columns of `docs`, a probability for each label, and `toxic`: the last one is at least 0.5.

    `docs` needs doc_id (integer) and text.  With no labelled documents every probability is 0.5
    less a little, and no document is toxic.
    """
    scored = score_documents(docs, fit_chain(docs, labels, list(names)))
    return scored.withColumn("toxic", F.col(f"p_{names[-1]}") > 0.5)
