"""The corpus jobs over a folder of landed tables; each applies one operator to its whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.collocations import collocations
from gridcast.llm.common import read_corpus
from gridcast.llm.language import identify_languages
from gridcast.llm.line_quality import judge_documents
from gridcast.llm.mixing import mix_documents
from gridcast.llm.near_duplicates import near_duplicates
from gridcast.llm.pieces import decode_texts, encode_texts
from gridcast.llm.repeated_passages import remove_repeated_passages
from gridcast.llm.sharding import shard_documents
from gridcast.llm.token_files import read_token_files, write_token_files
from gridcast.llm.toxicity import find_toxic
from gridcast.llm.vector_search import nearest_neighbours
from gridcast.session import work_path


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is toxic, with the probability of each label of the chain."""
    found = find_toxic(read_corpus(spark, folder, "documents").select("doc_id", "text"), read_corpus(spark, folder, "labels"))
    return found.drop("text")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix_documents(read_corpus(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", taken, "source")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and shared lines of each document, and whether it is kept."""
    return judge_documents(read_corpus(spark, folder, "documents")).drop("removed_lines")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document, every shard with the corpus's mixture of sources."""
    return shard_documents(read_corpus(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal texts that each document belongs to."""
    return near_duplicates(read_corpus(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page from its text, markup and address."""
    return identify_languages(read_corpus(spark, folder, "pages"), read_corpus(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of each document, its other best segmentations with all scores, and whether it decodes unchanged."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return decode_texts(encode_texts(docs)).select(
        "doc_id", "pieces", "scores", "changes", F.size("pieces").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("unchanged"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token-id files, and read the place and checksum of each back."""
    path = work_path(spark, "token-files", uuid.uuid4().hex)
    write_token_files(read_corpus(spark, folder, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"), "vec_id % 100 = 0")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_corpus(spark, folder, "documents"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return remove_repeated_passages(read_corpus(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
