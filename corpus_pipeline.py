"""The corpus pipeline: quality rules, toxicity, near duplicates, mixing and segmentation into pieces.

Each stage takes the documents that the one before it wrote.  All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import numbered, packed, read_corpus, stored
from gridcast.llm.line_quality import keep_good_documents
from gridcast.llm.mixing import mix_documents
from gridcast.llm.near_duplicates import near_duplicates
from gridcast.llm.pieces import encode_texts
from gridcast.llm.toxicity import find_toxic


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the rules, without the lines that many documents share."""
    kept = keep_good_documents(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic."""
    rows, columns = packed(docs, ("doc_id", "text"))
    return find_toxic(rows, read_corpus(spark, folder, "labels")).where("not toxic").select(*columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    gone = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(stored(gone, "duplicates"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    rows, columns = packed(docs, ("doc_id", "source", "text"))
    rows = numbered(rows, "mixing-input")
    copies = stored(mix_documents(rows, carried=("_row",)).where("copies > 0").select("_row", "copies"), "copies")
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.join(copies, "_row").withColumn("_copy", repeated).select(*columns)


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, and its other best segmentations with all scores."""
    return encode_texts(docs.select("doc_id", "source", "text")).select("doc_id", "source", "pieces", "scores", "changes")


STAGES = [("quality rules", quality_rules), ("toxicity", toxicity), ("near duplicates", near_dedup),
          ("mixing", mixing), ("pieces", pieces)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
