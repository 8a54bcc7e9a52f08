"""Token-id files: frequency-ranked ids in a byte-aligned code with separate control bytes.

A file is a sequence of blocks of whole documents in ascending doc_id order.  Within a block, ids
are replaced by their rank in frequency, so the usual ones take one byte.  Two bits per id say how
many bytes it takes; four such pairs make a control byte.  Control bytes and data lie apart, so a
block is decoded by looking all its control bytes up in one table.  Blocks are Parquet rows: any
store that Spark writes to can hold them, and a lost task leaves no half-written block behind.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.common import map_batches, stored
from gridcast.session import ship_package

END_ID = 2
#: Ids after which a block is closed.
BLOCK_IDS = 1 << 20
#: Words that a worker remembers.  When full, it keeps those met first: common ones come early.
WORDS_HELD, WORDS_KEPT = 500_000, 200_000
BLOCKS = ("part int, block int, doc_ids array<long>, sizes array<int>, by_rank array<int>, n_ids long, "
          "control binary, data binary")

#: For each control byte, which of the 4 bytes of its 4 ids are stored.
_STORED = np.arange(4) <= (np.arange(256)[:, None, None] >> np.array([0, 2, 4, 6])[:, None] & 3)

#: Byte-level tokenizers write visible Latin-1 bytes as they are, and others from character 256 on.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(_HIDDEN_BYTES)}


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """Ids by rank, control bytes and data bytes of a vocabulary's ids."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    place = np.zeros(len(counts), np.uint32)
    place[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[:len(ids)] = place[ids]
    code = ((ranks > 0xFF).view(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = (code << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return by_rank, control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[_STORED[control].reshape(-1, 4)].tobytes()


def unpack(by_rank: np.ndarray, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that `pack` was given."""
    stored_bytes = _STORED[np.frombuffer(control, np.uint8)].reshape(-1, 4)
    ranks = np.zeros(stored_bytes.shape, np.uint8)
    ranks[stored_bytes] = np.frombuffer(data, np.uint8)
    return by_rank[ranks.view("<u4").ravel()[:n]]


class WordIds(dict):
    """Word -> its ids as bytes, for tokenizers that lower-case words and drop white space."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.whole.get_added_tokens_decoder().values()]
        self.merge = self.whole.model.tokenize
        one, apart = self._encode("A bcé,\n d"), [self[w.encode()] for w in ("a", "bcé", ",", "d")]
        if one != b"".join(apart):
            raise ValueError(f"{path} doesn't encode words apart")

    def _encode(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,!?;:*#%&$")
        text = word.decode()
        # Lower case turns some letters into a letter and a mark, which stays with what follows.
        if stem and len(stem) < len(word) and stem.decode().lower().isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif text.isalpha() and text.islower() and is_normalized("NFC", text):
            # one run of lower-case letters: nothing to normalise or to split
            ids = array("I", [t.id for t in self.merge(word.decode("latin-1").translate(_BYTE_CHARACTERS))]).tobytes()
        else:
            ids = self._encode(word.decode())
        self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        raw = text.encode()
        if any(s in raw for s in self.special):
            return self._encode(text)
        if len(self) > WORDS_HELD:
            for word in list(self)[WORDS_KEPT:]:
                del self[word]
        return b"".join(map(self.__getitem__, raw.lower().split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def _block(part: int, number: int, docs: list, texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    by_rank, control, data = pack(ids)
    values = [part, number, docs, [len(t) // 4 for t in texts], by_rank.astype(np.int32), len(ids), control, data]
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(),
             pa.binary(), pa.binary()]
    names = ["part", "block", "doc_ids", "sizes", "by_rank", "n_ids", "control", "data"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every text, end each with END_ID, and write the blocks in ascending doc_id order.

    `docs` needs doc_id (integer) and text; a null text is empty, a null id comes first, and rows
    that share an id follow each other.  `tokenizer` defaults to word_bpe_49k.json in the folder
    that TOKENIZER_DIR names.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        part, number, held, docs_held, texts = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs_held.append(doc)
                texts.append(words.text_ids(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield _block(part, number, docs_held, texts)
                    number, held, docs_held, texts = number + 1, 0, [], []
        if docs_held:
            yield _block(part, number, docs_held, texts)

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(encode, BLOCKS).write.parquet(path)


def _documents(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row in batch.to_pylist():
        ids = unpack(np.array(row["by_rank"], "<u4"), row["control"], row["data"], row["n_ids"])
        ends = np.cumsum([0, *row["sizes"]])
        texts = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        n = len(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
             pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(row["sizes"], pa.int64()),
             pa.array(texts, pa.binary())], ["part", "block", "doc_id", "_at", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (unsigned 32-bit, little-endian)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("_n").over(earlier("part")), F.lit(0)).alias("_before"))
    starts = stored(sizes.join(before, "part").select("part", "block", (
        F.col("_before") + F.coalesce(F.sum("n_ids").over(earlier("part", "block")), F.lit(0))).alias("_first")), "block-starts")
    rows = map_batches(blocks, _documents, "part int, block int, doc_id long, _at long, n_tokens long, ids binary")
    return rows.join(starts, ["part", "block"]).select("doc_id", (F.col("_first") + F.col("_at")).alias("start"), "n_tokens", "ids")
