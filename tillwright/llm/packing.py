"""Documents packed into training sequences of one length: concatenate and cut.

The first pass encodes each document once, writes the ids and leaves a token
total per partition.  Running sums over those totals give every document its
place in one long stream.  The second pass cuts the stream into fixed windows
and leaves a boundary record for each piece.  Only the last window is not full,
and no document moves between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.scratch import stored
from tillwright.llm.tokens import encoder

ENCODED = "doc_id long, part long, before long, doc_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
ROWS = 256


def encode(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of each text (doc_id, text) with ``end_id`` after it, and the ids before it in its partition.

    A null text is empty.  ``ids`` holds little-endian unsigned 16-bit integers, or 32-bit ones for a
    vocabulary beyond 65,536.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids = [words.encode(text or "") + end for text in rows.column(1).to_pylist()]
                sizes = np.array([len(x) // words.dtype.itemsize for x in ids])
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part)), pa.array(starts), pa.array(sizes),
                     pa.array(ids, pa.binary())], ["doc_id", "part", "before", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in sequences of ``length`` tokens.

    Returns (doc_id, start, length, doc_tokens, sequence_id, offset, ids): which tokens of its document a
    piece holds, where it lies in which sequence, and its ids as little-endian unsigned 32-bit integers.
    Sequences are numbered from 0 without gaps.  Every id, the end id too, lies in exactly one piece.
    Repeated rows are packed each; a null text is its end id alone.
    """
    width = encoder(tokenizer).dtype
    encoded = stored(encode(docs, tokenizer, end_id), "encoded")
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(offsets), "part")  # one row per partition of the input

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                out: list[tuple] = []
                for doc, place, total, ids in zip(*(c.to_pylist() for c in batch.slice(at, ROWS).columns)):
                    ids, done = np.frombuffer(ids, width).astype("<u4").tobytes(), 0
                    while done < total:
                        sequence, offset = divmod(place + done, length)
                        size = min(length - offset, total - done)
                        out.append((doc, done, size, total, sequence, offset, ids[4 * done:4 * (done + size)]))
                        done += size
                types = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.select("doc_id", F.col("base") + F.col("before"), "doc_tokens", "ids").mapInArrow(run, PIECES)
