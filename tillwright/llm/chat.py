"""Training examples from conversations: one per assistant turn, with everything before it as context.

The template marks each turn.  Control strings inside texts are escaped, so a
text can never open or end a turn, and formatted examples read back exactly.
Conversations stream through sorted partitions: memory holds one conversation's
context, however many conversations a partition has.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\e", ": ": "\\c"}
_PLAIN = re.compile(r"\\|###|</turn>|: ")
_ESCAPED = re.compile(r"\\[\\hec]")
_BACK = {v: k for k, v in ESCAPES.items()}
EXAMPLE = "conv_id long, example long, text string, loss_start long, loss_end long, whole boolean"
BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _BACK[m[0]], text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted example."""
    return [tuple(map(unescape, turn[len(OPEN):].split(": ", 1))) for turn in text.split(CLOSE)[:-1]]


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], wide: int | None):
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[wide]) if wide is not None else 100
        if size >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def examples():
        current, context, number, waiting = object(), "", 0, None
        for conv, role, text in rows():
            if conv != current:
                if waiting:
                    yield (*waiting, True)
                elif context:
                    yield current, number, context, 0, 0, True
                current, context, number, waiting = conv, "", 0, None
            if waiting:
                yield (*waiting, False)
                waiting = None
            header, body = f"{OPEN}{escape(role or '')}: ", escape(text or "")
            start = len(context) + len(header)
            context += header + body + CLOSE
            if role == "assistant":
                waiting = conv, number, context, start, start + len(body)
                number += 1
        if waiting:
            yield (*waiting, True)
        elif context:
            yield current, number, context, 0, 0, True

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
    yield from _batches(examples(), ["conv_id", "example", "text", "loss_start", "loss_end", "whole"], types, 2)


def assistant_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns (conv_id, example, text, loss_start, loss_end, whole).  Only the reply between the two
    code-point offsets is trainable.  ``whole`` marks the example that holds the entire conversation;
    where the last turn is not the assistant's, that is an extra example with nothing trainable.

    Turns are ordered by turn, then role and text; repeated rows are turns of their own.  A null text
    is empty, a null role has no name, and rows with a null conv_id form one conversation.  Rows of a
    conversation come out together and in order.
    """
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .select("conv_id", "role", "text").mapInArrow(_expand, EXAMPLE)


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests():
        loss, loss_chars, chars = hashlib.sha256(), 0, 0
        for batch in batches:
            for i in range(batch.num_rows):
                conv, _, text, start, end, whole = (c[i].as_py() for c in batch.columns)
                reply = unescape(text[start:end])
                loss.update(reply.encode())
                loss_chars, chars = loss_chars + len(reply), chars + len(text)
                if whole:
                    turns, read = hashlib.sha256(), read_turns(text)
                    for role, said in read:
                        turns.update(f"{role}\n{said}\n".encode())
                    yield conv, len(read), turns.hexdigest(), loss_chars, loss.hexdigest(), chars
                    loss, loss_chars, chars = hashlib.sha256(), 0, 0

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    yield from _batches(digests(), names, types, None)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back and describe each conversation: its turns and all text under the loss mask.

    ``examples`` comes from ``assistant_examples`` with its rows still in order.
    """
    return examples.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                           "loss_sha256 string, formatted_chars long")
