"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import os
import random
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwright.llm import (chat, components, decontaminate, html_text, langid, packing, passages, pii, quality,
                            simhash, tokens, wavelet)

DOCS = "doc_id long, text string, lang string, kept string, spans string"


def prose(rng, words, syllables=("ba", "ko", "ti", "re", "mu", "sel", "dan", "or", "vi", "pe")):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, ties, a repeated row, a null id, null, empty and very long texts."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(40)]
    near = [t.rsplit(" ", 1)[0] + " changed" for t in texts[:10]]
    long = prose(rng, 30_000)
    odd = [None, "", " \n\t", "one", long, long + " more", texts[0].upper()]
    rows = [(i, t, "xx", "k", "s") for i, t in enumerate([*texts, *texts[:5], *near, *odd])]
    rows += [rows[3], (None, texts[1], None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def groups_of(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


# --- near duplicates ---------------------------------------------------------------

def test_components_of_chains_stars_and_repeats(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4), (4, 5), (None, 3)]
    links = spark.createDataFrame(pairs, "a long, b long")
    want = groups_of([p for p in pairs if None not in p], {n for p in pairs for n in p if n is not None})
    assert {r.node: r.component for r in components.connected_components(links, "a", "b").collect()} == want
    assert components.connected_components(links.where("false"), "a", "b").isEmpty()


def test_four_shared_positions_always_hold_an_indexed_triple():
    triples = [set(t) for t in simhash.indexed_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if words else 0


def test_near_duplicate_groups_equal_all_pairs(docs, nothing):
    rows = docs.collect()
    prints = {r.text: fingerprint_by_hand(r.text) for r in rows}
    want = groups_of([(a, b) for a, b in combinations(set(prints.values()), 2) if (a ^ b).bit_count() <= 4],
                     set(prints.values()))
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[want[prints[r.text]]] = min(r.doc_id, first.get(want[prints[r.text]], r.doc_id))
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted(str((r.doc_id, r["print"] % 2**64, r.component_id)) for r in got) == \
        sorted(str((r.doc_id, prints[r.text], first[want[prints[r.text]]])) for r in rows)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert simhash.keep_one_of_each(nothing).isEmpty()


def test_links_of_a_dense_list_connect_it_without_all_pairs():
    members = np.array([1 << i for i in range(40)] + [0], np.uint64)
    links = list(simhash._linked(members, 2))
    assert len(links) == 40 and len(set(groups_of(links, members.tolist()).values())) == 1


# --- quality -----------------------------------------------------------------------

def test_measures_by_hand():
    text = "a b c d a b c x\n# é\n\n# é\n \n# é"
    words = text.encode().split()
    #                                      n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    assert quality.measures(text.encode(), words) == [14, 14, 3, 2, 12]
    assert quality.measures(b"", []) == [0, 0, 0, 0, 0]


def test_quality_model_tells_noise_from_prose(spark, docs, nothing):
    rng = random.Random(1)

    def row(good):
        text = prose(rng, 80)
        return (text if good else text.replace(" ", "$$ ")).encode(), int(good)

    model = quality.train([row(i % 3 > 0) for i in range(300)])
    held_out = [row(i % 2) for i in range(100)]
    assert np.mean([(model.probability(t, t.split()) >= 0.5) == bool(y) for t, y in held_out]) >= 0.97
    judged = {r.doc_id: r for r in quality.judge(docs, model).collect()}
    assert not judged[55].kept and judged[55].n_words == 0 and judged[20].kept
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.kept for r in kept.where("doc_id IS NOT NULL").collect()} == {"k"}
    assert quality.judge(nothing, quality.train([])).isEmpty()


# --- language ----------------------------------------------------------------------

def test_gradients_match_finite_differences():
    model = langid.ByteGru(["a", "b"], hidden=3)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    codes, target = np.random.default_rng(0).integers(1, 5, (6, 4)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss():
        return -np.log(model.positions(codes)[:, target, np.arange(4)]).mean()

    slopes = model.gradients(codes, target)
    for name, at in (("in_f", (1, 2)), ("in_b", (7, 3)), ("re_f", (4, 1)), ("re_b", (8, 0)), ("out", (0, 4)), ("bias", (1, 0))):
        value = model.weights[name][at]
        model.weights[name][at] = value + 1e-2
        above = loss()
        model.weights[name][at] = value - 1e-2
        assert abs((above - loss()) / 2e-2 - slopes[name][at]) < 1e-3, name
        model.weights[name][at] = value


def test_held_out_languages(spark, nothing):
    rng = random.Random(2)
    kinds = {"p": ("ba", "ko", "ti"), "q": ("öl", "sch", "ung"), "r": ("ció", "ñ", "que")}
    rows = [(i, prose(rng, 40, kinds[k]), k) for i, k in enumerate("pqr" * 40)]
    model = langid.train([(t.encode(), k) for _, t, k in rows[:60]], steps=150)
    odd = [(900, None, None), (901, "12 + 3!", None), (902, "", None)]
    found = langid.identify(spark.createDataFrame(rows[60:] + odd, "doc_id long, text string, lang string"), model)
    got = {r.doc_id: r for r in found.collect()}
    assert np.mean([got[i].lang_pred == k for i, _, k in rows[60:]]) >= 0.95
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= r.score <= 1 for r in got.values())
    assert langid.identify(nothing, langid.train([])).isEmpty()


# --- web pages ---------------------------------------------------------------------

@pytest.mark.parametrize("html,text", [
    ("<p>One<p>Two <b>bold<br>line</p>", "One\n\nTwo bold\nline"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
    ("<table><tr><th>Name<th>N<tr><td>Long name<td>7</table>after", "Name       N\nLong name  7\n\nafter"),
    ("<div hidden>no</div><p style='display: none'>no</p><script>if (a</b) '<p>'</script>yes &amp; no", "yes & no"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("a < b </i> <!-- c", "a < b"), ("", ""), (None, ""),
    ("<div>" * 5000 + "deep", "deep"), ("<td>lost cell</td>", "lost cell"),
    ("<head><title>T</title><p>Text", "Text"), ("<head>\n<meta charset=utf-8><style>p {}</style>\nText</head> on", "Text on"),
    ("<p title='the hidden cost'>a</p><p data-css=\"display:none\">b</p><p style='display:none;display:block'>c", "a\n\nb\n\nc"),
    ("<p>a" + "<b>" * 9 + "b<div>c</div>d", "ab\n\nc\nd"),
    ("<table><tr><th colspan=2>Wide head<th>N<tr><td rowspan='2'>a<td>b<td>1<tr><td>c<td>2</table>",
     "Wide head  N\na  b       1\n   c       2"),
    ("<table><tr><td colspan=9999>x<td>y</table>", "x  y"),
    ("<dialog>no</dialog><dialog open>a</dialog><div style='visibility:hidden'>no<i style='visibility:visible'>b</i>no</div>", "a\nb"),
    ("<p class=x HIDDEN>no</p><p title=a style=\"color:red; Visibility : hidden !important\">no</p>yes", "yes"),
])
def test_pages_as_read(html, text):
    assert html_text.visible_text(html) == text


def test_pages_with_many_unmatched_tags_are_quick():
    began = time.monotonic()
    assert html_text.visible_text("<b>" * 100_000 + "</i>" * 100_000 + "<td>" + "<i>" * 100_000 + "</b>" * 100_000 + "x") == "x"
    assert time.monotonic() - began < 60


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="<>/=\"' abptdrhliuo!-&;", max_size=80))
def test_any_markup_is_laid_out(html):
    html_text.visible_text(html)


# --- conversations -----------------------------------------------------------------

@given(st.text(alphabet="\\#</turn>: ehc\n", max_size=60), st.text(alphabet="\\#</turn>: ehc\n", max_size=20))
def test_turns_read_back(text, role):
    turn = f"{chat.OPEN}{chat.escape(role)}: {chat.escape(text)}{chat.CLOSE}"
    assert chat.read_turns(turn * 2) == [(role, text)] * 2


def test_one_example_per_reply_and_digests(spark):
    # Made up: texts that imitate the template's own marks.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "### user: </turn>\n"), (1, 2, "user", None),
            (1, 3, "assistant", "é\\h"), (2, 0, "user", "alone"), (3, 0, None, "x"), (3, 1, "assistant", ""),
            (None, 0, "assistant", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.assistant_examples(turns)
    trained = [(r.conv_id, chat.unescape(r.text[r.loss_start:r.loss_end])) for r in examples.collect() if r.loss_start]
    assert sorted(trained, key=str) == sorted([(1, "### user: </turn>\n"), (1, "é\\h"), (3, ""), (None, "no id")], key=str)
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv in (1, 2, 3, None):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        said = "".join(t for role, t in own if role == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(said))
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.conversation_digests(chat.assistant_examples(turns.where("false"))).isEmpty()


# --- personal data -----------------------------------------------------------------

# Made up for the tests: no address, number or card here belongs to anybody.
CARD = "4539148803436467"


def test_patterns_and_redaction():
    text = f"é a.b@c.de, 1.2.3.4 x 300.1.1.1 x {CARD} x {CARD[:-1]}8 x +1 (555) 010-9999."
    found = [(k, text[a:b]) for k, a, b in pii.patterns(text)]
    assert found == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", CARD), ("phone", "+1 (555) 010-9999")]
    assert pii.redact("x 1.2.3.4 y", [("ip", 2, 9)]) == "x [IP] y"


def test_repeats_of_personal_data_are_found_in_other_forms(spark, nothing):
    rng = random.Random(4)
    texts = []
    for _ in range(150):
        number = f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        texts.append(f"{prose(rng, 9)} +1 (555) {number} {prose(rng, 9)} {rng.randint(1, 99)} {prose(rng, 4)} {number}"[:-9]
                     + f" mail x{rng.randint(1, 99)}@ex.org")
    model = pii.train(texts)
    rows = spark.createDataFrame([(1, "call +1 (555) 321-7654 or 321-7654 on day 12", "a"), (2, None, "b"), (3, "", "c")],
                                 "doc_id long, text string, spans string")
    tagged = {r.doc_id: r for r in pii.tag(rows, model).collect()}
    assert [(s["start"], s["end"]) for s in tagged[1].spans if s.matched] == [(5, 22)]
    assert tagged[2].text is None and not tagged[2].spans and not tagged[3].spans
    clean = {r.doc_id: r.text for r in pii.redact_texts(rows, model).collect()}
    assert clean[1].startswith("call [PHONE] or ") and clean[1].endswith("on day 12") and clean[2] is None
    assert pii.tag(nothing, None).isEmpty() and pii.train(["no data"]) is None


def test_numbers_of_any_length():
    zeros = "0" * 5000
    assert pii.patterns(f"1.2.3.{zeros}7 x 1.2.3.{zeros}700") == [("ip", 0, 5007)]


def test_messages_that_swing_settle():
    text = " ".join(f"5{i % 3}5-0{i % 7}1{i % 2}" for i in range(300))
    size = len(pii.KINDS) + 1
    swinging = pii.SkipChain(np.zeros((len(pii._shape("0", "0")), size)), np.array([-9 * np.eye(size), -9 * np.eye(size)]))
    assert np.isfinite(swinging.marginals(pii.build_graph([text], [[]]))).all()


def test_evidence_reaches_every_repeat_whatever_the_other_texts():
    text = "call 321-7654 " + "or 321-7654 " * 20 + "or +1 (555) 321-7654" + " or 321-7654" * 20
    size = len(pii.KINDS) + 1
    even = pii.SkipChain(np.zeros((len(pii._shape("0", "0")), size)), np.array([np.zeros((size, size)), 6 * np.eye(size)]))
    assert len(pii.find([text], even)[0]) == 42
    sure = pii.SkipChain(np.zeros_like(even.unary), even.pair)
    sure.unary[0, 4] = 9
    assert pii.find(["ring 321-7654"], sure)[0] == pii.find(["ring 321-7654", text], sure)[0] == [("phone", 5, 13)]


# --- tokens ------------------------------------------------------------------------

@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="aZé\u0301ñßÅ.,' \n\t1<|#\u00a0", max_size=40))
def test_words_encode_like_whole_texts(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        words = tokens.encoder(tokenizer(name))
        assert words.encode(text) == words._whole(text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 31), max_size=200))
def test_wavelet_matrix_answers_like_a_list(ids):
    matrix = wavelet.WaveletMatrix.build(np.array(ids, np.uint16), 5)
    assert matrix.tokens().tolist() == ids == [matrix.access(i) for i in range(len(ids))]
    for value in {*ids[:5], 3}:
        places = [i for i, x in enumerate(ids) if x == value]
        assert [matrix.select(value, k) for k in range(len(places) + 1)] == [*places, -1]
        assert matrix.count(value, len(ids) // 3, len(ids)) == sum(p >= len(ids) // 3 for p in places)


def test_shards_hold_every_document_in_order(spark, docs, nothing, scratch):
    path = tokenizer("byte_bpe_50k.json")
    words = tokens.encoder(path)
    wavelet.write_shards(docs, path, 0, f"{scratch}/shards", shard_tokens=3000)
    got = sorted(wavelet.read_documents(spark, f"{scratch}/shards").collect(), key=lambda r: r.start)
    want = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert [r.doc_id for r in got] == [r.doc_id for r in want]
    at = 0
    for g, w in zip(got, want):
        ids = np.frombuffer(words.encode(w.text or ""), words.dtype).tolist() + [0]
        assert np.frombuffer(g.ids, "<u4").tolist() == ids and (g.start, g.n_tokens) == (at, len(ids))
        at += len(ids)
    wavelet.write_shards(nothing, path, 0, f"{scratch}/none")
    assert wavelet.read_documents(spark, f"{scratch}/none").isEmpty()


def test_packed_pieces_cover_each_document_once(docs, nothing):
    path = tokenizer("word_bpe_49k.json")
    words = tokens.encoder(path)
    pieces = packing.pack(docs.where("doc_id IS NOT NULL").dropDuplicates(), path, 2, 512).collect()
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    ids = {d: np.frombuffer(words.encode(t or ""), words.dtype).astype("<u4").tobytes() + b"\2\0\0\0" for d, t in texts.items()}
    rebuilt, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(rebuilt.get(p.doc_id, b"")) and p.doc_tokens * 4 == len(ids[p.doc_id])
        rebuilt[p.doc_id] = rebuilt.get(p.doc_id, b"") + p.ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert rebuilt == ids
    assert list(filled) == list(range(len(filled))) and {filled[s] for s in list(filled)[:-1]} == {512}
    assert packing.pack(nothing, path, 2).isEmpty()


# --- benchmarks and passages ---------------------------------------------------------

def distance_by_hand(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@given(st.text("ab ", min_size=1, max_size=20), st.text("ab ", max_size=30))
def test_bit_parallel_distance(item, text):
    assert decontaminate.nearest(item, text) == distance_by_hand(item, text)


def test_benchmark_items_with_a_few_edits(spark, docs, nothing):
    rng = random.Random(9)
    items = [prose(rng, 30) for _ in range(5)]
    edited = items[1][:40] + "x" + items[1][41:90] + items[1][91:]
    texts = [f"{prose(rng, 50)} {items[0].upper()}\n{prose(rng, 9)}", f"{edited} {prose(rng, 5)}",
             items[2][:len(items[2]) // 2], None]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    more = docs.unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"),
                            allowMissingColumns=True)
    assert {tuple(r) for r in decontaminate.contaminated(more, bench).collect()} == {(1000, 0, 0), (1001, 1, 2)}
    assert decontaminate.drop_contaminated(more, bench).count() == more.count() - 2
    assert decontaminate.contaminated(nothing, bench).isEmpty()
    assert decontaminate.contaminated(docs, bench.where("false")).isEmpty()


def test_benchmark_item_without_its_first_word_at_the_start_of_a_text():
    item = "seven " + prose(random.Random(10), 40)
    index = decontaminate.PieceIndex([(1, item)], 5)
    assert index.search(item[6:]) == index.search(f"{item[6:]} and more") == {1: 6}


def test_repeated_paragraphs(spark, nothing):
    rng = random.Random(8)
    shared, own = prose(rng, 60), [prose(rng, 60) for _ in range(6)]
    near = shared.split()
    near[30] = "changed"
    rows = [(1, f"{own[0]}\n{shared}"), (2, f"{shared.upper()}\n{own[1]}"), (3, f"é\n{' '.join(near)}"), (4, own[2]),
            (5, "few words\nfew words"), (6, None), (7, "")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.removed, r.first_doc_id, r.copies) for r in found} == \
        {(1, False, 1, 3), (2, True, 1, 3), (3, True, 1, 3)}
    assert {r.doc_id: r.start_byte for r in found} == {1: len(own[0]) + 1, 2: 0, 3: 3}
    assert passages.repeated_passages(nothing).isEmpty()


@pytest.mark.parametrize("similarity", [0.8, 0.6])
def test_similar_lines_share_a_cluster_like_in_all_pairs(spark, similarity):
    rng = random.Random(21)
    lines = []
    for _ in range(12):
        first = prose(rng, 120).split()
        for changes in (0, 1, 1, 1, 2, 2, 2, 3, 5, 9):
            line = first.copy()
            for at in rng.sample(range(120), changes):
                line[at] = prose(rng, 1)
            lines.append(line)
    sets = [{tuple(line[i:i + 5]) for i in range(116)} for line in lines]
    similar = [(a, b) for a, b in combinations(range(len(lines)), 2)
               if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    rows = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: r.cluster for r in passages.repeated_passages(rows, similarity=similarity, held=10).collect()
             if r.bytes == len(" ".join(lines[r.doc_id]))}
    met = [a in found and found[a] == found.get(b) for a, b in similar]
    assert len(similar) > 100 and np.mean(met) >= 0.95
    true = groups_of(similar, range(len(lines)))
    assert all(true[a] == true[b] for a, b in combinations(found, 2) if found[a] == found[b])


def test_no_link_is_lost_in_a_band_key_with_many_members(spark):
    """Each line is similar only to the next one, so that one missed link breaks the chain."""
    words = prose(random.Random(22), 720).split()
    lines = [" ".join(words[i:i + 120]) for i in range(0, 600, 10)]
    digests = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], "uint64").view("int64").tolist()
    rows = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    entries = spark.createDataFrame([(1, d) for d in digests], "key long, digest long")
    for held in (10, 1000):
        links = passages.similar_paragraphs(entries, rows, 20, 0.8, held).collect()
        assert len({*groups_of([(r.a, r.b) for r in links], digests).values()}) == 1


def test_shared_keys_are_numbered_across_batches():
    keys = [1, 2, 2, 2, 3, 4, 4, 5]
    for size in (1, 2, 3, 8):
        batches = [pa.RecordBatch.from_arrays([pa.array(keys[i:i + size]), pa.array(range(i, min(i + size, 8)))], ["key", "digest"])
                   for i in range(0, 8, size)]
        got = [r for b in passages._shared(4)(iter(batches)) for r in b.to_pylist()]
        assert [r["digest"] for r in got] == [1, 2, 3, 5, 6] and {r["part"] for r in got} == {0}


def test_passages_repeat_inside_other_lines(spark):
    rng = random.Random(12)
    inside, broken = prose(rng, 50).split(), prose(rng, 50).split()
    texts = [f"{prose(rng, 90)} {' '.join(inside)} {prose(rng, 70)}", f"{prose(rng, 30)} {' '.join(inside).upper()}",
             f"é {prose(rng, 40)}\n{' '.join(broken)} {prose(rng, 80)}",
             "\n".join(" ".join(broken[i:i + 5]) for i in range(0, 50, 5)), prose(rng, 200)]
    found = passages.repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.removed, r.first_doc_id, r.copies) for r in found} == \
        {(0, False, 0, 2), (1, True, 0, 2), (2, False, 2, 2), (3, True, 2, 2)}
    for r in found:
        words = texts[r.doc_id].encode()[r.start_byte:r.start_byte + r.bytes].decode().lower().split()
        assert len(words) == 32 and " ".join(words) in " ".join(inside if r.doc_id < 2 else broken)
