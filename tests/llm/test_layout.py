"""Shards, rearranged texts and manifests against plain Python, on rows made up here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillwright.llm import infill, merkle, rendezvous

DOCS = "doc_id long, text string, lang string, shard string, record long, place string"


@pytest.fixture(scope="module")
def docs(spark):
    """Null and repeated ids, repeated rows, texts with markers, one longer than two pieces, clashing columns."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab <>é😀\n", k=rng.randint(1, 90))) for _ in range(300)]
    texts += [None, "", "<P>", "x<M>y", "é<S", "<" * 50, "ab😀" * 60_000]
    rows = [(i, t, ["en", "fr", None, "é"][i % 4], "own", i, "p") for i, t in enumerate(texts)]
    rows += [(None, "no id", "en", None, None, None), (None, None, "en", None, None, None), (7, "other", "fr", "", 1, "")]
    rows += [(9, "again", "lone", "s", 1, "p")] + rows[:3] * 40
    return spark.createDataFrame(rows, DOCS).repartition(5)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- shards ------------------------------------------------------------------------

def test_every_row_is_in_one_shard_with_gapless_slots(spark, docs, scratch):
    rendezvous.write_shards(docs, "doc_id", [1, 2, 0, 1], scratch + "/shards")
    got = rendezvous.with_slots(rendezvous.read_shards(spark, scratch + "/shards", docs)).collect()
    assert sorted(map(repr, (r.record for r in got))) == sorted(map(repr, docs.collect()))
    slots, shards = {}, {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        shards.setdefault(r.record.doc_id, set()).add(r.shard)
    assert set(slots) == {0, 1, 3} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_shards_of_nothing(spark, docs, scratch):
    rendezvous.write_shards(docs.where("false"), "doc_id", [1], scratch + "/none")
    assert rendezvous.with_slots(rendezvous.read_shards(spark, scratch + "/none", docs)).isEmpty()
    with pytest.raises(ValueError):
        rendezvous.shard_of(F.lit(1), [0, 0])


def test_shares_follow_weights_and_a_new_shard_only_takes(spark):
    keys = spark.range(40_000)
    before, after = rendezvous.shard_of(F.col("id"), [1, 2, 1]), rendezvous.shard_of(F.col("id"), [1, 2, 1, 4])
    rows = keys.groupBy(before.alias("a"), after.alias("b")).count().collect()
    assert all(r.b in (r.a, 3) for r in rows)
    share = {b: sum(r["count"] for r in rows if r.b == b) / 40_000 for b in range(4)}
    assert all(abs(share[b] - w / 8) < 0.01 for b, w in enumerate([1, 2, 1, 4]))
    as_text = rendezvous.shard_of(F.col("id").cast("string"), [1, 2, 1])
    assert keys.where(before != as_text).isEmpty()


# --- filling in the middle ---------------------------------------------------------

def rearranged(doc_id, text):
    """The rule in plain Python: length, form, part lengths, output and original text."""
    text = text or ""
    n, digest = len(text), sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in infill.MARKERS) or h[2] % 100 >= 90:
        return n, "plain", None, None, text, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_outputs_and_restored_texts(docs):
    pieces = infill.fill_in_middle(docs)
    want = [(r.doc_id, *rearranged(r.doc_id, r.text)) for r in docs.collect()]
    got = infill.restoration_digests(pieces).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((*w[:5], sha(w[5]), sha(w[6]))) for w in want)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    outputs = {}
    for p in pieces.collect():
        outputs.setdefault((p.doc_id, p.text_key, p.row), []).append((p.position, p.piece))
    joined = ["".join(piece for _, piece in sorted(o)) for o in outputs.values()]
    assert sorted(joined) == sorted(w[5] for w in want)
    assert max(len(p) for o in outputs.values() for _, p in o) <= infill.PIECE + 3
    assert infill.restoration_digests(infill.fill_in_middle(docs.where("false"))).isEmpty()


# --- manifests ---------------------------------------------------------------------

def tree_by_hand(nodes, fanout):
    """Root of a list of digests, and each one's siblings as (before, after) from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            run = i - i % fanout
            proof.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + fanout])))
        at = [i // fanout for i in at]
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def leaf_by_hand(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_manifest_equals_trees_built_by_hand(docs, fanout):
    got = merkle.manifest(docs, F.col("lang"), F.col("doc_id"), [F.col("doc_id"), F.col("text")], F.col("doc_id"), fanout)
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, leaf_by_hand(r.doc_id, r.text), r.doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree_by_hand([x[2] for x in sorted(groups[g], key=lambda x: x[:3])], fanout) for g in names}
    root, above = tree_by_hand([trees[g][0] for g in names], fanout)
    want = [(x[3], x[2], trees[g][0], root, proof + up) for g, up in zip(names, above)
            for x, proof in zip(sorted(groups[g], key=lambda x: x[:3]), trees[g][1])]
    rows = [(r.kept, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got.collect()]
    assert sorted(map(repr, rows)) == sorted(map(repr, want))


def test_a_changed_row_leads_to_another_root(docs):
    values = [F.col("doc_id"), F.col("text")]
    rows = merkle.manifest(docs.where("doc_id < 60"), F.lit("all"), F.col("doc_id"), values,
                           F.struct("doc_id", merkle.leaf(F.col("doc_id"), F.concat("text", F.lit("!"))).alias("changed")))
    same, other = merkle.folded(F.col("leaf"), F.col("proof")), merkle.folded(F.col("kept.changed"), F.col("proof"))
    assert rows.where(same != F.col("root")).isEmpty() and rows.where(other == F.col("root")).isEmpty()


def test_small_manifests(docs):
    def build(rows):
        return merkle.manifest(rows, F.col("lang"), F.col("doc_id"), [F.col("text")], F.col("doc_id")).collect()

    assert build(docs.where("false")) == []
    [only] = build(docs.where("lang = 'lone'"))
    assert only.leaf == only.subroot == only.root == leaf_by_hand("again") and only.proof == []
