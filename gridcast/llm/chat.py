"""Chat training windows: turn-aligned spans of conversations within a token budget.

Prefix sums of turn tokens place every turn on the line of its conversation.  The line is cut into
stretches of SPAN_TOKENS; the turns that lie within a stretch make a window, and a turn that crosses
a cut is a window of its own.  So where a turn goes follows from its own place alone, and a
conversation of any length is formatted by many tasks.  Every window starts with the conversation's
system turn and the last turns before it, up to HISTORY_TOKENS, from whichever windows.  These are repeats: only assistant
texts that are new in a window are targets of the loss.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.common import map_batches, stored
from gridcast.llm.token_files import word_ids
from gridcast.session import ship_package

SPAN_TOKENS = 1536
HISTORY_TOKENS = 384
#: Tokens that a turn's markers and line breaks take.
MARKER_TOKENS = 4
#: Turn numbers that are summed together.
TURN_BLOCK = 1000

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
WINDOWS = ("conv_id long, window long, text string, context_turns int, "
           "loss array<struct<begin: int, end: int>>")


def escape(text: str) -> str:
    """Put a backslash into every string that could begin a marker."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_out(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_window(turns: list[dict]) -> tuple[str, int, list[dict]]:
    """Text of a window, how many of its turns are repeats, and the character spans under the loss."""
    parts, loss, at = [], [], 0
    for turn in turns:
        head, body = f"{START}{_role_out(turn['role'])}\n", escape(turn["text"])
        if turn["role"] == "assistant" and not turn["repeated"]:
            loss.append({"begin": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), sum(t["repeated"] for t in turns), loss


def read_window(text: str) -> list[tuple[str, str]]:
    """(role, text) of the turns of a formatted window."""
    return [(_role_in(role), unescape(body)) for role, body in _TURN.findall(text)]


def _format(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    done = [format_window(turns) for turns in batch.column("turns").to_pylist()]
    spans = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
    yield pa.RecordBatch.from_arrays(
        [batch.column("conv_id"), batch.column("window"), pa.array([d[0] for d in done], pa.string()),
         pa.array([d[1] for d in done], pa.int32()), pa.array([d[2] for d in done], spans)],
        ["conv_id", "window", "text", "context_turns", "loss"])


def _counted(turns: DataFrame, tokenizer: str | None) -> DataFrame:
    """Add `tokens`, what a turn takes in a formatted window."""
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        size = lambda text: len(words.text_ids(text)) // 4
        tokens = [size(_role_out(role)) + size(escape(text)) + MARKER_TOKENS
                  for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], [*batch.schema.names, "tokens"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in turns.schema)
    return map_batches(turns, count, f"{schema}, tokens long")


def _placed(turns: DataFrame, tokenizer: str | None) -> DataFrame:
    """Turns with their tokens, number and first token on the conversation's line."""
    rows = turns.select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = _counted(rows, tokenizer).withColumn("block", F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-1)))
    sums = rows.groupBy("conv_id", "block").agg(F.sum("tokens").alias("n"), F.count("*").alias("k"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"),
                         F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias("k"))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("number", F.row_number().over(within.rowsBetween(Window.unboundedPreceding, 0)) - 1)
            .withColumn("first", F.sum("tokens").over(within) - F.col("tokens")).join(before, ["conv_id", "block"])
            .select("conv_id", "role", "text", "tokens", (F.col("number") + F.col("k")).alias("number"),
                    (F.col("first") + F.col("n")).alias("first")))


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Windows of all conversations: conv_id, window, text, context_turns and loss (character spans).

    `turns` needs conv_id, turn, role and text; others are ignored.  Turns go by number, nulls
    first, repeated numbers by role and text.  A null role or text is empty.  A window is longer
    than SPAN_TOKENS + HISTORY_TOKENS and the system turn only where a single turn is.  `tokenizer`
    defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    stretch = F.floor(F.col("first") / SPAN_TOKENS)
    crosses = (F.col("first") + F.col("tokens") > (stretch + 1) * SPAN_TOKENS).cast("long")
    placed = stored(_placed(turns, tokenizer).withColumn("window", 2 * stretch + crosses), "placed-turns")
    starts = stored(placed.groupBy("conv_id", "window").agg(F.min("first").alias("start")), "window-starts")
    system = (F.col("number") == 0) & (F.col("role") == "system")
    columns = ["conv_id", "window", "number", "role", "text"]
    last = 2 * F.floor((F.col("first") + HISTORY_TOKENS) / SPAN_TOKENS) + 1  # that can begin so soon after the turn
    later = F.filter(F.sequence("window", last), lambda w: w > F.col("window"))
    history = (placed.where(~system).withColumn("window", F.explode(later)).join(starts, ["conv_id", "window"])
               .where(F.col("start") - F.col("first") <= HISTORY_TOKENS))
    heads = (placed.where(system).withColumnRenamed("window", "own").join(starts, "conv_id")
             .where(F.col("window") > F.col("own")))
    rows = placed.select(*columns, F.lit(False).alias("repeated")).unionByName(
        history.unionByName(heads, allowMissingColumns=True).select(*columns, F.lit(True).alias("repeated")))
    grouped = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("number", "role", "text", "repeated"))).alias("turns"))
    return map_batches(grouped, _format, WINDOWS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
    at, state = None, None

    def close() -> pa.RecordBatch:
        values = [at, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

    for batch in batches:
        for row in batch.to_pylist():
            if state is None or row["conv_id"] != at:
                if state:
                    yield close()
                at, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
            for role, text in read_window(row["text"])[row["context_turns"]:]:
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            for span in row["loss"]:
                target = unescape(row["text"][span["begin"]:span["end"]])
                state[2] += len(target)
                state[3].update(target.encode())
            state[4] += len(row["text"])
            state[5] += 1
    if state:
        yield close()


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back: turns and loss text of each conversation as counts and SHA-256 digests.

    A digest runs through a conversation in order, so one task reads its windows one after the
    other and holds none of them.
    """
    ship_package(windows.sparkSession)
    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long, n_windows long"))
