"""Token shards as wavelet matrices: succinct files that answer questions without being unpacked.

A shard holds the ids of consecutive documents as one bit-plane per id bit.
Each plane keeps running counts of its ones, so a reader can fetch the token at
a place, count an id in a range and find its k-th occurrence in one step per
plane.  Shards are rows of compressed Parquet files, which Spark writes to any
store in one committed step and reads back in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.tokens import encoder

SHARD_TOKENS = 1 << 21
SHARD = "part long, shard long, doc_ids binary, doc_sizes binary, n_tokens long, bits int, planes binary"
WORD = 64


class WaveletMatrix:
    """Ids of ``bits`` bits each; the plane of the highest bit comes first, zeros move before ones at each step."""

    def __init__(self, size: int, bits: int, planes: bytes):
        self.size, self.bits = size, bits
        words = -(-size // WORD)
        self.planes = np.frombuffer(planes, np.uint8).reshape(bits, words * WORD // 8)
        self._ones: np.ndarray | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        room = -(-len(ids) // WORD) * WORD // 8
        planes, order = np.zeros((bits, room), np.uint8), ids
        for k in range(bits):
            ones = (order >> (bits - 1 - k) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[k, :len(packed)] = packed
            order = np.concatenate([order[~ones], order[ones]])
        return cls(len(ids), bits, planes.tobytes())

    @property
    def ones(self) -> np.ndarray:
        """Ones before each 64-bit word of each plane, with the plane's total last."""
        if self._ones is None:
            each = np.bitwise_count(self.planes.view(np.uint64)).astype(np.int64)
            self._ones = np.concatenate([np.zeros((self.bits, 1), np.int64), np.cumsum(each, 1)], 1)
        return self._ones

    def _rank(self, plane: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        word, rest = divmod(at, WORD)
        partial = int(self.planes[plane].view("<u8")[word]) & ((1 << rest) - 1) if rest else 0
        return int(self.ones[plane, word]) + partial.bit_count()

    def _step(self, plane: int, at: int, one: int) -> int:
        rank = self._rank(plane, at)
        return self.size - int(self.ones[plane, -1]) + rank if one else at - rank

    def access(self, at: int) -> int:
        """The id at a place."""
        found = 0
        for k in range(self.bits):
            one = int(self.planes[k, at >> 3]) >> (at & 7) & 1
            found, at = found << 1 | one, self._step(k, at, one)
        return found

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs in [start, end)."""
        end = self.size if end is None else end
        for k in range(self.bits):
            one = value >> (self.bits - 1 - k) & 1
            start, end = self._step(k, start, one), self._step(k, end, one)
        return end - start

    def select(self, value: int, nth: int) -> int:
        """The place of an id's ``nth`` occurrence, counted from 0; -1 when there are fewer."""
        if not 0 <= nth < self.count(value):
            return -1
        at = 0
        for k in range(self.bits):
            at = self._step(k, at, value >> (self.bits - 1 - k) & 1)
        at += nth
        for k in reversed(range(self.bits)):
            one = value >> (self.bits - 1 - k) & 1
            zeros = self.size - int(self.ones[k, -1])
            wanted, low, high = at - zeros * one, 0, self.size
            while high - low > 1:
                middle = (low + high) // 2
                rank = self._rank(k, middle)
                low, high = (middle, high) if (rank if one else middle - rank) <= wanted else (low, middle)
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        order = np.zeros(self.size, np.uint32)
        for k in reversed(range(self.bits)):
            ones = np.unpackbits(self.planes[k], count=self.size, bitorder="little").astype(bool)
            zeros, before = self.size - np.count_nonzero(ones), np.empty_like(order)
            before[~ones], before[ones] = order[:zeros], order[zeros:] | np.uint32(1 << (self.bits - 1 - k))
            order = before
        return order


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) in ascending order of id, then text, and write shards to the folder ``path``.

    Each document is followed by ``end_id``.  A null text is its end id alone, null ids come first and
    repeated rows are written each.  A shard ends with the document that fills it.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        bits = max(1, int(max(words.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
        end = np.array([end_id], words.dtype).tobytes()
        doc_ids: list = []
        texts: list[bytes] = []
        held = 0

        def shard():
            sizes = np.array([len(t) // words.dtype.itemsize for t in texts], "<u4")
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), words.dtype), bits)
            known = np.array([-1 if d is None else d for d in doc_ids], "<i8")
            absent = np.packbits([d is None for d in doc_ids])
            values = [part, number, known.tobytes() + absent.tobytes(), sizes.tobytes(), matrix.size, bits,
                      matrix.planes.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, fields)], fields.names)

        fields = pa.schema([("part", pa.int64()), ("shard", pa.int64()), ("doc_ids", pa.binary()),
                            ("doc_sizes", pa.binary()), ("n_tokens", pa.int64()), ("bits", pa.int32()),
                            ("planes", pa.binary())])
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                doc_ids.append(doc.as_py())
                texts.append(ids)
                held += len(ids) // words.dtype.itemsize
                if held >= shard_tokens:
                    yield shard()
                    doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield shard()

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(run, SHARD).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back: (doc_id, start, n_tokens, ids) per document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    inside = Window.partitionBy("part").orderBy("shard")
    starts = sizes.join(F.broadcast(parts), "part") \
        .select("part", "shard", (F.col("base") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("base"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, doc_ids, doc_sizes, n_tokens, bits, planes in zip(*batch.columns):
                ids = WaveletMatrix(n_tokens.as_py(), bits.as_py(), planes.as_py()).tokens()
                lengths = np.frombuffer(doc_sizes.as_py(), "<u4").astype(np.int64)
                known = doc_ids.as_py()
                absent = np.unpackbits(np.frombuffer(known[8 * len(lengths):], np.uint8), count=len(lengths))
                ends = np.cumsum(lengths)
                raw = ids.astype("<u4", copy=False).tobytes()
                columns = [pa.array(np.frombuffer(known[:8 * len(lengths)], "<i8"), mask=absent.astype(bool)),
                           pa.array(base.as_py() + ends - lengths), pa.array(lengths),
                           pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return shards.join(F.broadcast(starts), ["part", "shard"]) \
        .select("base", "doc_ids", "doc_sizes", "n_tokens", "bits", "planes") \
        .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
