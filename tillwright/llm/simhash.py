"""Near-duplicate documents by SimHash fingerprints and a byte-position index with count filtering.

A 64-bit fingerprint is eight positioned bytes.  Two fingerprints that differ in
at most four bits share at least four of them.  The inverted index therefore
holds, for each fingerprint, triples of positioned bytes: with 20 triples, any
four shared positions contain an indexed one, so every such pair meets in some
posting list, and lists are 2^24 times shorter than the table, not 2^8 times.
Within a list the shared positional bytes of a pair are tallied, pairs below the
guaranteed minimum are dropped, and the bit distance of the rest is verified.

Equal fingerprints are collapsed before indexing, so thousands of copies of one
text cost one index entry.  A posting list gives links that connect its members
(a forest), never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.components import connected_components
from tillwright.llm.scratch import stored

BYTES = 8
HASH_SEED = 42


def indexed_triples() -> list[tuple[int, int, int]]:
    """Byte positions, three at a time, such that any four positions contain one of the triples.

    The positions form a ring of three groups; a triple lies inside a group or takes
    two positions of a group and one of the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def fits(triple):
        a, b, c = sorted(group[p] for p in triple)
        return a == b == c or (a == b and c == (a + 1) % 3) or (b == c and a == (b + 1) % 3)

    return [t for t in combinations(range(BYTES), 3) if fits(t)]


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned integer; zero when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(joined, HASH_SEED)]
    else:
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = [0, *(gaps[:len(words) - shingle_words] + 1).tolist()]
        ends = [*gaps[shingle_words - 1:].tolist(), len(joined)]
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, BYTES), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Column expression: a text's fingerprint as a signed 64-bit integer (the same bits)."""

    @F.arrow_udf("long")
    def computed(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint_of(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return computed(text.cast("binary"))


def _linked(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the members of one posting list exactly as all its close pairs would."""
    left = members
    while left.size > 1:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            one = reached.pop()
            differing = left ^ one
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
            close = shared >= BYTES - max_bits
            close[close] = np.bitwise_count(differing[close]) <= max_bits
            found, left = left[close], left[~close]
            yield from ((one, other) for other in found)
            reached.extend(found)


def _links(max_bits: int):
    """Read entries sorted by posting list and yield links; a list may span batches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys, prints):
            edges = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(keys)]
            several = ends - starts > 1
            pairs = [p for a, b in zip(starts[several], ends[several]) for p in _linked(prints[a:b], max_bits)]
            found = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        keys, prints = np.empty(0, np.int32), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1])
            if whole:
                yield links(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if keys.size:
            yield links(keys, prints)

    return run


def close_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``print``) of at most ``max_bits`` differing bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")

    def key(number, triple):
        parts = [F.shiftleft(F.shiftright("print", 8 * p).bitwiseAND(255), 8 * i) for i, p in enumerate(triple)]
        return (parts[0] + parts[1] + parts[2] + F.lit(number << 24)).cast("int")

    keys = F.array(*[key(i, t) for i, t in enumerate(indexed_triples())])
    return prints.select(F.explode(keys).alias("key"), "print").repartition("key") \
        .sortWithinPartitions("key").mapInArrow(_links(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by few differing bits.

    Returns one row per row of ``docs``: (doc_id, text_key, print, component_id), where
    ``component_id`` is the smallest id in the group and ``text_key`` tells apart rows that
    share an id.  Null and wordless texts have fingerprint zero and are linked like any other.
    Null ids are kept; they never become a component's id while another member has one.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                                fingerprint(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(close_fingerprints(classes, max_bits), "a", "b")
    rooted = classes.join(components, classes["print"] == components["node"], "left") \
        .select("print", "first_id", F.coalesce("component", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("print", "component_id", "root"), "print")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: the one with the smallest id.

    All columns are kept as they are.  Rows repeated with the same id and text count once.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    row = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("~")).alias("id"), "text_key")
    first = groups.groupBy("root").agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
                                       .alias("__row")).select("__row")
    keyed = docs.withColumn("__row", F.struct(F.coalesce(F.col(id_col).cast("string"), F.lit("~")).alias("id"),
                                              F.xxhash64(text_col).alias("text_key")))
    return keyed.join(first, "__row").dropDuplicates(["__row"]).drop("__row")
