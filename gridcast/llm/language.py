"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

* Text: a naive Bayes model of three-byte sequences, fitted on labelled documents.
* Markup: the language that the page declares; how far to trust it is counted over all pages.
* Address: how often each language occurs on the page's host.  A host with few pages leans on its
  address suffix, and that on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import map_batches, stored

#: Labelled documents that the text model is fitted on.
TRAINING_ROWS = 4000
GRAMS = 1 << 16
#: Neighbouring sequences overlap, so a text counts as at most this many independent ones.
MOST_EVIDENCE = 40
#: Pages' worth of trust in the wider group when a host or suffix is counted.
PRIOR_PAGES = 5.0

_HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)
_SPACES = re.compile(rb"[\x00-\x40]+")


def _grams(text: bytes) -> np.ndarray:
    """Hashed three-byte sequences of the lower-cased words."""
    data = np.frombuffer(_SPACES.sub(b" ", text.lower()), np.uint8).astype(np.uint32)
    whole = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (whole * np.uint32(2654435761)) >> np.uint32(16)


def _count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    langs = np.array(batch.column("lang").to_pylist(), object)
    texts = batch.column("text")
    for lang in set(langs):
        counts = np.zeros(GRAMS, np.int64)
        for k in np.flatnonzero(langs == lang):
            counts += np.bincount(_grams((texts[k].as_py() or "").encode()), minlength=GRAMS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                         ["lang", "gram", "n"])


def fit_text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, for each, the log probability of every sequence.

    Fitted on the TRAINING_ROWS documents with the lowest hash of doc_id among those with a language.
    """
    chosen = stored(docs.where("lang is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
                    .limit(TRAINING_ROWS), "language-sample")
    sample = docs.where("lang is not null").select("doc_id", "lang", "text").join(chosen, "doc_id", "left_semi")
    counts = (map_batches(sample, _count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), GRAMS), 0.5)
    np.add.at(table, (np.searchsorted(langs, counts["lang"].to_numpy(str)), counts["gram"].to_numpy()), counts["n"])
    return langs, np.log(table / table.sum(1, keepdims=True))


def _with_text_scores(pages: DataFrame, table: np.ndarray) -> DataFrame:
    """Add `text_scores`, the log likelihood of the visible text under each language."""
    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for html in batch.column("html"):
            grams = _grams(_HIDDEN.sub(b" ", (html.as_py() or "").encode()))
            total = table[:, grams].mean(1) * min(MOST_EVIDENCE, len(grams)) if len(grams) else np.zeros(len(table))
            found.append(total.tolist())
        rest = batch.drop_columns(["html"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found, pa.list_(pa.float64()))],
                                         [*rest.schema.names, "text_scores"])

    return map_batches(pages, score, "page_id long, host string, suffix string, declared string, text_scores array<double>")


def _best(scores: str) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int")


def _counts(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """Pages of each language by key, as an array `pages`."""
    each = F.array(*[F.count_if(F.col("by_text") == k + 1).cast("double") for k in range(n)])
    return rows.groupBy(*keys).agg(each.alias("pages"))


def _smoothed(pages: Column, wider: Column) -> Column:
    """Shares of each language, drawn towards those of the wider group."""
    total = F.aggregate(pages, F.lit(0.0), lambda a, x: a + x) + PRIOR_PAGES
    return F.zip_with(pages, wider, lambda x, w: (x + PRIOR_PAGES * w) / total)


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """page_id, host, declared, by_text, lang and probability of each page.

    `pages` needs page_id, url and html; `docs` needs doc_id, lang and text.  A page without text
    goes by its other evidence, one without any by the commonest language.  A null or broken address
    has the host "".  Without labelled documents all languages are null.
    """
    langs, table = fit_text_model(docs)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    declared = F.coalesce(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), host.alias("host"),
                        F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"), "html")
    if not langs:
        return rows.select("page_id", "host", "declared", *[F.lit(None).cast("string").alias(c) for c in ("by_text", "lang")],
                           F.lit(None).cast("double").alias("probability"))
    n = len(langs)
    scored = stored(_with_text_scores(rows, table).withColumn("by_text", _best("text_scores")), "text-scores")
    even = F.array(*[F.lit(1.0 / n)] * n)
    overall = _counts(scored, n).select(_smoothed(F.col("pages"), even).alias("overall"))
    suffixes = _counts(scored, n, "suffix").crossJoin(F.broadcast(overall)).select(
        "suffix", _smoothed(F.col("pages"), F.col("overall")).alias("wider"))
    hosts = stored(_counts(scored, n, "host", "suffix").join(suffixes, "suffix").select(
        "host", _smoothed(F.col("pages"), F.col("wider")).alias("prior")), "host-priors")
    # P(declared | language) up to a factor that all languages share
    markup = stored(_counts(scored, n, "declared").crossJoin(F.broadcast(_counts(scored, n).withColumnRenamed("pages", "all"))).select(
        "declared", F.zip_with("pages", "all", lambda x, a: (x + 1) / (a + n)).alias("trust")), "markup-trust")
    log_sum = F.zip_with(F.zip_with("text_scores", "prior", lambda t, p: t + F.log(p)), "trust", lambda s, d: s + F.log(d))
    fused = scored.join(hosts, "host").join(markup, "declared").withColumn("fused", log_sum)
    top = F.array_max("fused")
    mass = F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("fused")))
    name = lambda place: F.element_at(F.array(*map(F.lit, langs)), place)
    return fused.select("page_id", "host", "declared", name(F.col("by_text")).alias("by_text"),
                        name(F.array_position("fused", top).cast("int")).alias("lang"), (1 / mass).alias("probability"))
