"""Texts rearranged for learning to fill in the middle, as pieces that are put in order by a secondary sort.

A text is cut at two places into prefix, middle and suffix, and its output puts
the middle last, with a marker before each part.  No task ever joins a long text
again: parts leave as pieces of bounded length, keyed by document and position in
the output.  One shuffle brings a document's pieces together, and a sort within
partitions puts them in order, spilling where it must.  Readers then see each
document as a stream.  Sorting the same partitions by the places that the markers
tell gives back the original text, without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
ORDERS = {"plain": [""], "psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}
READING_ORDER = {"": 0, PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE = 1 << 16  # code points
BATCH = 1 << 22  # code points, or this many over 1,024 pieces
DOCUMENT = ["doc_id", "text_key", "row", "n", "form", "prefix_chars", "middle_chars"]
PIECES = "doc_id long, text_key long, row long, n long, form string, prefix_chars long, middle_chars long, " \
         "position long, piece string"


def _plan(doc_id: Column, text: Column, seed: int, plain_percent: int, spm_percent: int) -> list[Column]:
    """Length, form and part lengths of a text, drawn from a hash of its document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    n = F.char_length(text).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((n == 0) | marked | (third % 100 >= 100 - plain_percent), "plain") \
        .when(fourth % 100 < spm_percent, "spm").otherwise("psm")
    cuts = first % (n + 1), second % (n + 1)
    return [n.alias("n"), form.alias("form"), F.when(form != "plain", F.least(*cuts)).alias("prefix_chars"),
            F.when(form != "plain", F.greatest(*cuts) - F.least(*cuts)).alias("middle_chars")]


def _in_batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], text_at: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; the length of the text in column ``text_at`` counts."""
    def batch(held):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_at] or "") + BATCH // 1024
        if size >= BATCH:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces():
        for *document, text in _rows(batches):
            form, prefix, middle = document[4:]
            if form == "plain":
                parts = {"": text}
            else:
                parts = {PREFIX: text[:prefix], MIDDLE: text[prefix:prefix + middle], SUFFIX: text[prefix + middle:]}
            position = 0
            for marker in ORDERS[form]:
                part = parts[marker]
                for at in range(0, max(len(part), 1), PIECE):
                    piece = part[at:at + PIECE] if at else marker + part[:PIECE]
                    yield *document, position, piece
                    position += len(piece)

    types = [pa.int64()] * 4 + [pa.string()] + [pa.int64()] * 3 + [pa.string()]
    yield from _in_batches(pieces(), [*DOCUMENT, "position", "piece"], types, 8)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """The rearranged texts of ``docs`` (doc_id, text), as pieces that lie together by document and in order.

    Returns (doc_id, text_key, row, n, form, prefix_chars, middle_chars, position, piece).  A document's
    output is its pieces joined; ``position`` counts the code points before a piece.  Form ``psm`` is
    prefix, suffix, middle, form ``spm`` suffix, prefix, middle; ``plain`` texts stay as they are.  Those
    are empty or hold a marker themselves, or are chosen by hash.  Cuts, too, depend on seed and id alone.

    A null text is empty.  A null id is hashed as an empty one.  Rows with one id are documents of their own
    (``text_key`` and ``row`` tell them apart), repeated rows included.  Other columns are not read.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    planned = docs.select(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_key"),
                          F.monotonically_increasing_id().alias("row"),
                          *_plan(doc_id, text, seed, plain_percent, spm_percent), text.alias("text"))
    return planned.mapInArrow(_cut, PIECES).repartition("doc_id", "text_key") \
        .sortWithinPartitions("doc_id", "text_key", "row", "position")


def _digest_outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass every piece on with its place in the original text, and a closing row with the output's digest."""
    def placed():
        last, digest, part = None, None, 0
        for *document, position, piece in _rows(batches):
            if position == 0:
                if last:
                    yield *last, len(READING_ORDER), 0, "", digest.hexdigest()
                last, digest, part = document, hashlib.sha256(), 0
            digest.update(piece.encode())
            if document[4] != "plain" and piece[:3] in MARKERS:
                part, piece = READING_ORDER[piece[:3]], piece[3:]
            yield *document, part, position, piece, None
        if last:
            yield *last, len(READING_ORDER), 0, "", digest.hexdigest()

    types = [pa.int64()] * 4 + [pa.string()] + [pa.int64()] * 4 + [pa.string()] * 2
    yield from _in_batches(placed(), [*DOCUMENT, "part", "position", "piece", "output_sha256"], types, 9)


def _digest_originals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def documents():
        digest = hashlib.sha256()
        for doc_id, _, _, *plan, _, _, piece, output in _rows(batches):
            digest.update(piece.encode())
            if output:
                yield doc_id, *plan, output, digest.hexdigest()
                digest = hashlib.sha256()

    names = ["doc_id", *DOCUMENT[3:], "output_sha256", "restored_sha256"]
    types = [pa.int64()] * 2 + [pa.string()] + [pa.int64()] * 2 + [pa.string()] * 2
    yield from _in_batches(documents(), names, types, 2)


def restoration_digests(pieces: DataFrame) -> DataFrame:
    """Digests of each output, and of the text that it restores to.

    ``pieces`` comes from ``fill_in_middle`` with its rows still in order.  Returns (doc_id, n, form,
    prefix_chars, middle_chars, output_sha256, restored_sha256).  The original is put together from
    the markers found in the output, not from the lengths beside it.
    """
    placed = pieces.mapInArrow(_digest_outputs, PIECES.replace("position", "part long, position") + ", output_sha256 string")
    return placed.sortWithinPartitions("doc_id", "text_key", "row", "part", "position").mapInArrow(
        _digest_originals, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                           "output_sha256 string, restored_sha256 string")
