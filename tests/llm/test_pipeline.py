"""The corpus pipeline from tables to packed sequences, on documents made up here."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long, quality string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good documents, a copy, a near copy, a benchmark leak, personal data, junk and rows with nulls."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(31)
    good = [prose(rng, 120) for _ in range(60)]
    item = prose(rng, 30)
    texts = [*good, good[0], good[1].rsplit(" ", 1)[0], f"{good[2][::-1]} {item} {prose(rng, 80)}",
             f"{prose(rng, 100)} write to someone.new@example.org today {prose(rng, 20)}",  # made-up address
             *[prose(rng, 100).replace(" ", " $# ") for _ in range(30)], "too short", "", None]
    rows = [(i, t, "xx", "s", len(t or ""), "own") for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(rng, 90), None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i < 60), 0) for i in [*range(0, 50), *range(64, 90)]]
    for name, data, schema in (("documents", rows, DOCS), ("labels", labels, LABELS), ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = corpus_pipeline.table(spark, folder, "documents")
    kept, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality"]) == {*range(64), None}
    assert set(kept["quality"]) - set(kept["near duplicates"]) == {60, 61}
    assert set(kept["near duplicates"]) - set(kept["decontamination"]) == {62}
    assert "[EMAIL] today" in kept["personal data"][63] and "@" not in kept["personal data"][63]
    assert kept["personal data"][7] == kept["quality"][7]


def test_a_whole_run_packs_what_was_kept(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {*range(60), 63, None}
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    by_place = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(b == (a[0], a[1] + a[2]) or b == (a[0] + 1, 0) and a[1] + a[2] == 4096
               for a, b in zip(by_place, [x[:2] for x in by_place[1:]]))


def test_no_documents(spark, folder, scratch):
    for name in ("documents", "labels", "benchmark"):
        corpus_pipeline.table(spark, folder, name).where("false").write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
