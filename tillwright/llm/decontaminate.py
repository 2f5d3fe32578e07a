"""Documents that hold benchmark items, word for word or with a few edits.

An item that occurs with at most k edits, cut into k + 1 pieces, leaves one
piece untouched.  All pieces of a block of items are looked up in one pass over
each document; around every hit the item is compared by edit distance, with
Myers' bit-parallel method.  Case and white space are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 1_000_000
FOUND = "doc_id long, item_id long, distance long"


def plain(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def edit_budget(item: str, error_percent: int) -> int:
    return len(item) * error_percent // 100


def nearest(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any part of ``text``."""
    if item in text:
        return 0
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = every, 0, len(item)
    best = score
    for c in text:
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & every, up & level
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | ~((same | down) | rise) & every, rise & (same | down)
    return best


class PieceIndex:
    """The pieces of some items, looked up together in one pass over a text."""

    def __init__(self, items: list[tuple[int, str]], error_percent: int):
        import ahocorasick

        self.items, self.percent = items, error_percent
        where: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            pieces = edit_budget(item, error_percent) + 1
            cuts = [len(item) * i // pieces for i in range(pieces + 1)]
            for a, b in zip(cuts, cuts[1:]):
                where.setdefault(item[a:b], []).append((number, b))
        self.automaton = ahocorasick.Automaton()
        for piece, found in where.items():
            self.automaton.add_word(piece, found)
        if where:
            self.automaton.make_automaton()
        self.compare = lru_cache(maxsize=10_000)(nearest)

    def search(self, text: str) -> dict[int, int]:
        """Edit distance of each item that occurs in ``text`` within its budget."""
        text = plain(text)
        begins: dict[int, set[int]] = {}
        if self.items:
            for end, found in self.automaton.iter(text):
                for number, after in found:
                    begins.setdefault(number, set()).add(end + 1 - after)
        out = {}
        for number, starts in begins.items():
            item_id, item = self.items[number]
            budget, best, done = edit_budget(item, self.percent), None, -len(item) - 1
            for start in sorted(starts):
                if start < done:
                    continue
                low, high = max(0, start - budget), start + len(item) + 2 * budget
                done = start + budget + 1
                distance = self.compare(item, text[low:high])
                best = distance if best is None else min(best, distance)
                if not best:
                    break
            if best is not None and best <= budget:
                out[item_id] = min(best, out.get(item_id, best))
        return out


def contaminated(docs: DataFrame, benchmark: DataFrame, error_percent: int = 5, min_chars: int = 40) -> DataFrame:
    """Return (doc_id, item_id, distance) for each document of ``docs`` and benchmark item found in it.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  An item may be changed by as many
    single-character edits as ``error_percent`` of its length.  Null texts match nothing.  Items under
    ``min_chars`` characters are phrases that any text may hold and are left out.  Items are taken in
    blocks of about ``BLOCK_CHARS`` characters, one pass over the documents for each block, so memory
    doesn't grow with the benchmark.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        texts = sorted((r["item_id"], plain(r["text"])) for r in own)
        part = _scan(docs, [x for x in texts if len(x[1]) >= min_chars], error_percent)
        found = part if found is None else found.unionAll(part)
    return found


def _scan(docs: DataFrame, items: list[tuple[int, str]], error_percent: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PieceIndex(items, error_percent)
        for batch in batches:
            rows = [(doc.as_py(), item, distance) for doc, text in zip(*batch.columns)
                    for item, distance in index.search(text.as_py()).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 3)],
                                             ["doc_id", "item_id", "distance"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL").mapInArrow(run, FOUND)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_percent: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null id are searched and dropped alike."""
    keyed = docs.withColumn("__row", F.xxhash64("text"))
    hits = contaminated(keyed.select(F.col("__row").alias("doc_id"), "text"), benchmark, error_percent, min_chars)
    return keyed.join(hits.select(F.col("doc_id").alias("__row")).distinct(), "__row", "left_anti") \
        .select(*docs.columns)
