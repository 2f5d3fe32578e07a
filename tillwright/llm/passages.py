"""Text that repeats across documents: paragraphs, exactly or nearly, and equal passages wherever they lie.

Every paragraph of some length gets MinHash values over its five-word shingles,
grouped in bands.  Paragraphs that agree in a band are compared by the exact
Jaccard similarity of their shingles, links are joined to clusters, and all but
the first occurrence of a cluster can go.  Equal paragraphs are collapsed before
banding.  However many paragraphs share a band, all of them meet: they are split
into parts, and every two parts are compared in a task of their own.

A passage can also repeat inside longer or edited paragraphs, or run over short
lines.  So the words of a text, whatever its lines, are hashed in runs of 32, and
of every 19 neighbouring runs the one with the smallest hash is looked up.  The
choice depends on the words alone, so equal passages of 50 words share a run.

Texts stay where they are.  Hashes are compared first; then a second pass sends
the words of paragraphs with a possible partner, and the places of runs that repeat.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.components import connected_components
from tillwright.llm.marks import marked, may_hold
from tillwright.llm.scratch import stored

SHINGLE = 5
MOST_BANDS = 16
REMEMBERED = 100_000  # digests a task remembers, so as not to send a text again
RUN, PASSAGE = 32, 50  # words; RUN is a power of two
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def tuned(similarity: float, missed: float = 0.005) -> tuple[int, int]:
    """Bands and rows such that at most a share ``missed`` of pairs at ``similarity`` agree in no band."""
    for rows in (3, 2):
        bands = ceil(log(missed) / log(1 - min(similarity, 0.99) ** rows))
        if bands <= MOST_BANDS:
            return bands, rows
    return ceil(log(missed) / log(1 - similarity)), 1


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of a text's runs of five words, in order (a shorter text is one shingle)."""
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    if len(one) < SHINGLE:
        one = np.concatenate([one, np.zeros(SHINGLE - len(one), np.uint64)])
    mixed = np.zeros(len(one) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        mixed = (mixed ^ one[i:len(one) - SHINGLE + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


class Bands:
    """MinHash band keys: ``rows`` smallest hashes of a paragraph's shingles make the key of each of ``bands``."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        self.primes = np.random.default_rng(11).integers(1, 1 << 32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
        self.shifts = np.random.default_rng(12).integers(0, 1 << 32, (bands * rows, 1), dtype=np.uint32)

    def keys(self, mixed: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Keys (bands, paragraphs) of paragraphs whose shingles begin at ``starts`` in ``mixed``."""
        low = np.minimum.reduceat(mixed.astype(np.uint32) * self.primes + self.shifts, starts, axis=1).astype(np.uint64)
        keys = np.arange(self.bands, dtype=np.uint64)[:, None] + np.uint64(1)
        for i in range(self.rows):
            keys = (keys ^ low[i::self.rows]) * np.uint64(0xD6E8FEB86659FD93)
            keys ^= keys >> np.uint64(32)
        return keys.view(np.int64)


def _lines(text: bytes, min_words: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """Start, length and lower-case words of each line with enough of them."""
    at = 0
    for line in text.split(b"\n"):
        words = line.lower().split()
        if len(words) >= min_words:
            yield at, len(line), words
        at += len(line) + 1


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and texts, 128 documents at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 128):
            yield tuple(c.to_pylist() for c in batch.slice(at, 128).columns)


def _known(docs: DataFrame) -> DataFrame:
    return docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def paragraphs(docs: DataFrame, min_words: int, bands: Bands) -> DataFrame:
    """One row per line of at least ``min_words`` words: place in its UTF-8 text, digest of its words, band keys."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _texts(batches):
            places, digests, mixed = [], [], []
            for doc, text in zip(ids, texts):
                for start, size, words in _lines(text, min_words):
                    places.append((doc, start, size))
                    digests.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
                    mixed.append(shingles(words))
            if places:
                begins = np.cumsum([0, *map(len, mixed[:-1])])
                keys = bands.keys(np.concatenate(mixed), begins).T
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in zip(*places)), pa.array(np.array(digests, np.uint64).view(np.int64)),
                     pa.array(keys.tolist(), pa.list_(pa.int64()))], ["doc_id", "start_byte", "bytes", "digest", "bands"])

    return _known(docs).mapInArrow(run, "doc_id long, start_byte long, bytes long, digest long, bands array<long>")


def paragraph_words(docs: DataFrame, min_words: int, wanted: np.ndarray) -> DataFrame:
    """Words (digest, words) of the paragraphs whose digests may be ``wanted``, about once per task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for _, texts in _texts(batches):
            found = {}
            for text in texts:
                joined = [b" ".join(words) for _, _, words in _lines(text, min_words)]
                digests = np.fromiter(map(xxhash.xxh3_64_intdigest, joined), np.uint64, len(joined)).view(np.int64)
                keep = may_hold(wanted, digests)
                found.update((d, w) for d, w, k in zip(digests.tolist(), joined, keep.tolist()) if k and d not in sent)
            if len(sent) > REMEMBERED:
                sent.clear()
            sent.update(found)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([*found], pa.int64()), pa.array([*found.values()], pa.binary())],
                                                 ["digest", "words"])

    return _known(docs).mapInArrow(run, "digest long, words binary").groupBy("digest").agg(F.min("words").alias("words"))


def chosen_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the runs that stand for a text; none if it is shorter than a passage."""
    if len(words) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    mixed, size = np.fromiter(map(crc32, words), np.uint64, len(words)), 1
    while size < RUN:
        mixed = (mixed[:-size] * np.uint64(0xD6E8FEB86659FD93) ^ mixed[size:]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        size *= 2
    least = np.lib.stride_tricks.sliding_window_view(mixed, PASSAGE - RUN + 1).argmin(1)
    at = np.unique(least + np.arange(len(least)))
    return at, mixed[at]


def _run_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _texts(batches):
        keys = np.concatenate([chosen_runs(text.lower().split())[1] for text in texts])
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])


def _run_places(repeated: np.ndarray):
    """Places of the runs whose hashes may repeat.  A digest of the words themselves names their cluster."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _texts(batches):
            rows = []
            for doc, text in zip(ids, texts):
                words = text.lower().split()
                first, keys = chosen_runs(words)
                first = first[may_hold(repeated, keys)]
                if len(first):
                    space = np.r_[True, IS_SPACE[np.frombuffer(text, np.uint8)], True]
                    edges = np.flatnonzero(space[1:] != space[:-1])
                    for i in first.tolist():
                        start, end = int(edges[2 * i]), int(edges[2 * (i + RUN) - 1])
                        rows.append((doc, start, end - start, xxhash.xxh3_64_intdigest(b" ".join(words[i:i + RUN])) - (1 << 63)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start_byte", "bytes", "cluster"])

    return run


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of words that occur more than once, so chosen that every repeated passage of 50 words holds one."""
    hashes = _known(docs).mapInArrow(_run_hashes, "key long").groupBy("key").count().where("count > 1")
    runs = stored(_known(docs).mapInArrow(_run_places(marked(hashes, "key")),
                                          "doc_id long, start_byte long, bytes long, cluster long"), "repeated-runs")
    shared = runs.groupBy("cluster").agg(F.count(F.lit(1)).alias("copies"),
                                         F.min(F.struct("doc_id", "start_byte")).alias("first")).where("copies > 1")
    return runs.join(shared, "cluster")


def _not_covered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop runs that lie in repeated paragraphs of their document; what can go must lie in what goes anyway.

    Rows are sorted by document, paragraphs before runs, and place.
    """
    doc, spans, gone = None, [], []
    for batch in batches:
        keep = []
        for own, start, size, removed, is_run in zip(*(batch[c].to_pylist() for c in (
                "doc_id", "start_byte", "bytes", "removed", "is_run"))):
            if own is None or own != doc:
                doc, spans, gone = own, [], []
            if is_run:
                around = gone if removed else spans
                i = bisect_right(around, start, key=lambda span: span[0]) - 1
                keep.append(i < 0 or around[i][1] < start + size)
                continue
            keep.append(True)
            for known in (spans, gone) if removed else (spans,):
                if known and start - known[-1][1] <= 2:  # at most an empty line between them
                    known[-1][1] = start + size
                else:
                    known.append([start, start + size])
        yield batch.filter(pa.array(keep, pa.bool_()))


def _shared(held: int):
    """Of entries sorted by key, keep those whose key occurs more than once, in numbered parts of ``held``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, first = np.empty((2, 0), np.int64), 0  # a row held back, and its number within its key
        for batch in chain(batches, [None]):
            rows = rows if batch is None else np.concatenate([rows, [c.to_numpy() for c in batch.columns]], 1)
            if not rows.size:
                continue
            same = rows[0, 1:] == rows[0, :-1]
            starts = np.flatnonzero(np.r_[True, ~same])
            number = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.r_[starts, rows.shape[1]]))
            number[:starts[1] if len(starts) > 1 else None] += first
            keep = (number > 0) | np.r_[same, False]
            keep[-1] &= batch is None  # the next batch may go on with this key
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (*rows, number // held)], ["key", "digest", "part"])
            rows, first = rows[:, -1:], int(number[-1])

    return run


def linked_sets(sets: list[np.ndarray], similarity: float) -> Iterator[list[int]]:
    """Numbers of the shingle sets, in groups that are connected exactly as all similar pairs would connect them."""
    left = list(range(len(sets)))
    while left:
        group = [left.pop(0)]
        for one in group:  # grows while it is read
            if not left:
                break
            other = np.concatenate([sets[i] for i in left])
            sizes = np.array([len(sets[i]) for i in left])
            at = np.minimum(np.searchsorted(sets[one], other), len(sets[one]) - 1)
            common = np.add.reduceat(sets[one][at] == other, np.cumsum(sizes) - sizes)
            close = common >= similarity * (sizes + len(sets[one]) - common)
            group.extend(i for i, c in zip(left, close) if c)
            left = [i for i, c in zip(left, close) if not c]
        yield group


def _verify(similarity: float):
    """Read members (group, digest, words) sorted by group; yield links (a, b) that connect the similar ones of each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digests, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = [(digests[g[0]], digests[i]) for g in linked_sets(sets, similarity) for i in g[1:]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 2)],
                                              ["a", "b"])

        for batch in batches:
            for own, digest, words in zip(*(c.to_pylist() for c in batch.columns)):
                if own != group:
                    yield links()
                    group, digests, sets = own, [], []
                digests.append(digest)
                sets.append(np.unique(shingles(words.split())))
        yield links()

    return run


def similar_paragraphs(entries: DataFrame, docs: DataFrame, min_words: int, similarity: float, held: int) -> DataFrame:
    """Links (a, b) between digests that share a band key in ``entries`` (key, digest) and are similar.

    Keys with the same members are looked at once.  A key with many members is split into parts of half of
    ``held``, and every two parts meet in a group of their own, so that no two members miss each other.
    """
    members = stored(entries.repartition("key").sortWithinPartitions("key", "digest")
                     .mapInArrow(_shared(max(held // 2, 1)), "key long, digest long, part long"), "shared-bands")
    same = F.struct(F.count(F.lit(1)), F.min("digest"), F.max("digest"), F.bit_xor(F.xxhash64("digest")))
    once = members.groupBy("key").agg(same.alias("members"), F.max("part").alias("last")) \
        .groupBy("members").agg(F.min(F.struct("key", "last")).alias("one")).select("one.*")
    members = stored(members.join(once, "key"), "distinct-bands")
    words = stored(paragraph_words(docs, min_words, marked(members, "digest"))
                   .join(members.select("digest").distinct(), "digest", "left_semi"), "paragraph-words")
    group = ["key", "low", "high"]
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last"))) \
        .where("other != part OR last = 0") \
        .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "digest")
    return met.join(words, "digest").repartition(*group).sortWithinPartitions(*group, "digest") \
        .select(F.xxhash64(*group).alias("group"), "digest", "words").mapInArrow(_verify(similarity), "a long, b long")


def repeated_passages(docs: DataFrame, min_words: int = 20, similarity: float = 0.8, held: int = 4096) -> DataFrame:
    """Find paragraphs (lines of at least ``min_words`` words) and passages that repeat in ``docs`` (doc_id, text).

    Returns one row per occurrence: (doc_id, start_byte, bytes, cluster, first_doc_id, copies, removed).
    Places count bytes of the UTF-8 text.  Paragraphs belong to a cluster when they are equal but for
    case and spacing, or are linked by a shingle similarity of at least ``similarity``.  All but the first
    occurrence, by doc_id and place, are ``removed``; rows repeated with one doc_id and text are one
    occurrence there, and all of them stay.  Null and short texts have no paragraphs.  ``held`` is the number
    of paragraphs that a task compares at a time.

    Equal passages of 50 words or more that such paragraphs don't cover are found wherever they lie.
    They are returned as runs of 32 words, which overlap in longer passages and reach to within 18 words
    of their ends.  Each run is a cluster of its own; ``copies`` counts those inside paragraphs too.
    """
    found = stored(paragraphs(docs, min_words, Bands(*tuned(similarity))), "paragraphs")
    classes = stored(found.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"),
                                                 F.min(F.struct("doc_id", "start_byte", "bands")).alias("first")), "paragraph-classes")
    links = similar_paragraphs(classes.select(F.explode("first.bands").alias("key"), "digest"), docs, min_words, similarity, held)
    classes = classes.select("digest", "copies", F.struct("first.doc_id", "first.start_byte").alias("first"))
    components = connected_components(links, "a", "b")
    rooted = classes.join(components, classes["digest"] == components["node"], "left") \
        .select("digest", "copies", "first", F.coalesce("component", "digest").alias("cluster"))
    clusters = rooted.groupBy("cluster").agg(F.sum("copies").alias("copies"), F.min("first").alias("first")) \
        .where("copies > 1")
    repeated = rooted.select("digest", "cluster").join(clusters, "cluster")
    lines = found.select("doc_id", "start_byte", "bytes", "digest").join(repeated, "digest")
    columns = ["doc_id", "start_byte", "bytes", "cluster", F.col("first.doc_id").alias("first_doc_id"), "copies",
               (~F.struct("doc_id", "start_byte").eqNullSafe(F.col("first"))).alias("removed")]
    both = lines.select(*columns, F.lit(False).alias("is_run")) \
        .unionAll(repeated_runs(docs).select(*columns, F.lit(True).alias("is_run")))
    return both.repartition("doc_id").sortWithinPartitions("doc_id", "is_run", "start_byte") \
        .mapInArrow(_not_covered, both.schema).drop("is_run")
