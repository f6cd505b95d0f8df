"""Text operators against plain brute-force versions, on rows made up for these tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import bpe, lattice
from eventlens.llm.contamination import benchmark_overlap
from eventlens.llm.fingerprints import compare_neighbours
from eventlens.llm.graph import components
from eventlens.llm.language import pick_each, predict_language, train_language
from eventlens.llm.lattice import Pieces, text_likelihood
from eventlens.llm.minhash import near_duplicates
from eventlens.llm.pagetext import extract_text, main_text
from eventlens.llm.repeats import cut_repeats
from eventlens.llm.toxicity import score_severity, train_severity
from eventlens.llm.urls import judge_urls

SCHEMA = "doc_id long, text string, n_words string, kept string, toxic string, score string"


@pytest.fixture(scope="module")
def rows():
    """Near copies, shared passages, repeated rows, nulls, blanks, one long text."""
    random.seed(3)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 5))) for _ in range(400)]
    say = lambda n: " ".join(random.choices(words, k=n))
    shared, base = say(40), say(120).split()
    texts = [say(random.randint(1, 90)) for _ in range(40)]
    for _ in range(25):
        copy = list(base)
        for _ in range(random.randint(0, 6)):
            copy[random.randrange(len(copy))] = random.choice(words)
        texts.append(" ".join(copy))
    texts += [say(5) + " " + shared + "\n" + say(9) for _ in range(6)] + [shared.upper(), "x" * 3000, say(20_000), "", " \t", None, "One", "One"]
    out = list(enumerate(texts, 1))
    return [*out, out[0], out[45], (None, "lost " + say(30)), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    named = {i: text for i, text in rows if i is not None}
    sets = {i: _shingles(text, 5) for i, text in named.items()}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        (i, len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates(empty).count() == 0


def test_repeats_equal_brute_force(docs, rows, empty):
    seen, expected = set(), []
    for _, text in sorted({(i if i is not None else -1, text or "") for i, text in rows}):
        data = text.encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen:
                gone[start:start + 100] = b"1" * 100
            seen.add(data[start:start + 100])
        expected.append(bytes(c for c, g in zip(data, gone) if not g))
    found = cut_repeats(docs)
    kept = [bytes(r.kept_bytes) for r in found.dropDuplicates(["doc_id", "n_bytes", "kept_bytes"]).collect()]
    assert sorted(kept) == sorted(expected)
    assert found.count() == len(rows)
    assert cut_repeats(empty).count() == 0


def test_repeated_rows_side_by_side_keep_their_text(spark):
    random.seed(8)
    say = lambda n: " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(n))
    first, second, passage = say(60), say(60), say(30)
    texts = [(1, first + passage, "a"), (1, first + passage, "b"), (2, second, "a"), (2, second, "a"), (3, passage, "a"), (3, passage, "a")]
    found = cut_repeats(spark.createDataFrame(texts, "doc_id long, text string, source string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.source, bytes(r.kept_bytes).decode()) for r in found) == [
        (1, "a", first + passage), (1, "b", first + passage), (2, "a", second), (2, "a", second), (3, "a", ""), (3, "a", "")]


def test_benchmark_overlap(spark, docs, rows, empty):
    passage = next(text for i, text in rows if i == 66).split()[10:25]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "one"), (3, None), (4, ""), (1, " ".join(passage))], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_overlap(docs, items).collect()}
    assert found[66]["items"] == ["1"] and found[66].n_hit == 15
    one = next(i for i, text in rows if text == "One")
    assert found[one]["items"] == ["2"] and found[one].n_hit == 1
    assert benchmark_overlap(empty, items).count() == 0
    assert {r.n_hit for r in benchmark_overlap(docs, items.limit(0)).collect()} == {0}


def test_tree_codec_equals_one_pass(monkeypatch, docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        codec = bpe.TreeCodec(file.read())
    monkeypatch.setattr(bpe, "LEAF", 7)
    random.seed(1)
    for _ in range(3000):
        text = "".join(random.choices(["a", "b ", " ", "  ", "\n", "'s", "'", "é", "12", "!!", " of", "　", "\t"], k=random.randint(0, 50)))
        ids = codec.encode(text)
        assert ids == codec.leaf(text)
        assert codec.decode(ids) == text.encode()
    for row in bpe.token_digests(docs, path).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert bpe.encode_texts(empty, path).count() == 0


def test_fingerprints(docs, rows, empty):
    found = compare_neighbours(docs)
    assert found.count() == len(rows)
    by_id = {r.doc_id: r for r in found.collect()}
    texts = {i: text or "" for i, text in rows}
    text, after = texts[50], texts[51]
    half = len(text) // 2
    assert by_id[50].edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in by_id.values())
    assert compare_neighbours(empty).count() == 0


def test_likelihood_base_equals_counts(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = docs["doc_id"] % 5 == 1
    found = text_likelihood(docs, held_out, path).collect()
    tokens = sum(len((text or "").encode().lower().split()) + 1 for i, text in rows if i is None or i % 5 != 1)
    assert len(found) == len(rows) and {r.train_tokens for r in found} == {tokens}
    assert all(r.score < 0 and r.base_score < 0 for r in found)
    assert text_likelihood(empty, held_out, path).count() == 0


def test_text_groups_are_fitted_to_all_texts(spark, monkeypatch):
    for name in ("GROUP_START", "GROUP_SAMPLE"):
        monkeypatch.setattr(lattice, name, 40, raising=False)
    random.seed(4)
    tongues = [["".join(random.choices("abcdeilnorst", k=5)) for _ in range(60)] for _ in range(lattice.GROUPS)]
    texts = [" ".join(random.choices(tongues[i % lattice.GROUPS], k=50)) for i in range(800)]
    table = spark.createDataFrame([(i, i >= 700, text) for i, text in enumerate(texts)], "id long, held_out boolean, text string")
    middles = lattice._find_groups(table)
    (batch,) = lattice._share_rows(table.where("not held_out").select("text").toArrow().combine_chunks().to_batches())
    shares = np.stack([np.frombuffer(x, np.float32) for x in batch["shares"].to_pylist()])
    near = (shares @ middles.T).argmax(axis=1)
    for k in set(near):
        whole = shares[near == k].sum(axis=0)
        assert np.allclose(middles[k], whole / np.linalg.norm(whole), atol=1e-5)


def test_likelihood_fits_pieces_to_all_words(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    random.seed(9)
    words = sorted({"".join(random.choices("abcdeilnorst", k=6)) for _ in range(36_000)})
    table = spark.createDataFrame([(i, " ".join(words[i::100])) for i in range(100)], "doc_id long, text string")
    load, loaded = Pieces.load, []
    monkeypatch.setattr(Pieces, "load", lambda path: loaded.append(load(path)) or loaded[-1])
    text_likelihood(table, F.lit(False), path)
    plain = load(path)
    letters = np.frombuffer("".join(f" {word}" for word in words).encode(), np.uint8).reshape(-1, 7)
    arcs = list(plain.arcs(letters))
    for _ in range(13):
        forward, backward = np.zeros((8, len(words))), np.zeros((8, len(words)))
        forward[0] = backward[7] = 1
        for start, end, rows, at in arcs:
            forward[end, rows] += forward[start, rows] * np.exp(plain.logs[at])
        for start, end, rows, at in sorted(arcs, key=lambda arc: -arc[1]):
            backward[start, rows] += backward[end, rows] * np.exp(plain.logs[at])
        counts = np.full(len(plain.logs), 0.1)
        for start, end, rows, at in arcs:
            np.add.at(counts, at, forward[start, rows] * np.exp(plain.logs[at]) * backward[end, rows] / forward[7, rows])
        plain.logs = np.log(counts / counts.sum())
    assert np.allclose(loaded[0].logs, plain.logs, atol=1e-6)


def test_short_words_score_as_in_log_space():
    model = Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model.logs[::7] -= 9  # a wide range of weights
    model.logs -= np.logaddexp.reduce(model.logs)
    random.seed(3)
    for size in (0, 1, 12, 40, 400):
        letters = np.array([[32, *random.choices([*b"etaoinshr", 0, 195, 169, 255], k=size)] for _ in range(50)], np.uint8)
        arcs = list(model.arcs(letters))
        uses, plain = np.zeros(len(model.logs)), np.zeros(len(model.logs))
        scores = model.score(letters.shape, arcs, uses)
        assert np.allclose(scores, model._score_long(letters.shape, arcs, plain), rtol=1e-12)
        assert np.allclose(uses, plain, atol=1e-9) and np.isfinite(scores).all()


def test_severity_finds_toxic_words(spark, docs, empty):
    random.seed(5)
    plain = ["tree", "river", "stone", "cloud", "house", "bread", "light", "water"]
    # Mild insults, made up as training rows.
    texts = [(i, " ".join(random.choices(plain, k=20) + (["blockhead", "numbskull"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = train_severity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    wrong = score_severity(table.withColumnRenamed("toxic", "label"), model).where("toxic <> (label = 1)").count()
    assert wrong == 0
    assert score_severity(docs, model).count() == docs.count()
    none = train_severity(empty, table.select("doc_id", "toxic"))
    assert not score_severity(docs, none).where("toxic").count()


def test_language(spark, docs, empty):
    random.seed(6)
    words = {"en": "the and of with that this from", "de": "der und von mit dass dieser aus", "fr": "le et de avec que cette dans"}
    table = spark.createDataFrame(
        [(i, " ".join(random.choices(words[lang].split(), k=15)), lang) for i, lang in enumerate(list(words) * 60)], "doc_id long, text string, lang string")
    model = train_language(table.where("doc_id < 120"))
    assert predict_language(table, model).where("lang <> lang_pred").count() == 0
    blank = predict_language(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model)
    assert {(r.lang_pred, r.score) for r in blank.collect()} == {("und", 0.0)}
    assert predict_language(empty, model).count() == 0


def test_a_sample_of_each_group(spark):
    rows = spark.range(40_000).selectExpr("id", "if(id % 100 = 0, 'small', if(id % 4000 = 1, 'tiny', 'large')) AS lang")
    places = rows.selectExpr("id", "lang", "xxhash64(id) AS place").collect()
    expected = {r.id for lang in ("small", "tiny", "large") for r in sorted((r for r in places if r.lang == lang), key=lambda r: r.place)[:30]}
    found = [r.id for r in pick_each(rows.crossJoin(spark.range(5).select()), "lang", 30).collect()]
    assert len(found) == 70 and set(found) == expected


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><header><a href=/>Home</a></header>
    <nav><ul><li><a href=/a>A</a></li></ul></nav><div class="cookie-notice">We use cookies on this site.</div>
    <article><h1>Big &amp; small</h1><p>One <b>t</b>wo<br>three<p>Four&nbsp;five <a href=x>six</a>.</p>
    <div class="comments"><p>Nice article, thank you for it!</p></div></article><form>Mail <input></form><footer>&copy; 2020</footer></body></html>"""
    assert main_text(page) == "Big & small One two three Four five six."
    found = extract_text(spark.createDataFrame([(1, None, "x"), (2, "", "y")], "page_id long, html string, text string"))
    assert [r.text for r in found.collect()] == ["", ""]


def test_url_rules(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow")]
    urls = ["http://A.example.net/en/1?q", "https://b.net/x#y", "http://example.net", "nothing", None, "http://xexample.net/en/1"]
    found = judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, rule string"), rules).collect()
    assert {(r.host, r.path, r.rule, r.verdict) for r in found} == {
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "/x", "net/", "block"), ("example.net", "", None, "allow"),
        ("", "", None, "allow"), ("xexample.net", "/en/1", "net/", "block")}


def test_url_templates_learn_from_labelled_pages_only(spark):
    rules = [("bad.example/ad/", "block"), ("good.example/x/", "allow")]
    urls = [f"http://{path}/{i}" for path, n in (("bad.example/ad", 6), ("bad.example/b", 20), ("good.example/x", 6), ("good.example/y", 20)) for i in range(n)]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules)
    assert {(r.host, r.verdict) for r in found.collect()} == {("bad.example", "block"), ("good.example", "allow")}


def test_components_of_a_chain(spark):
    links = spark.range(1, 60).selectExpr("id a", "id + 1 b")
    assert {r.root for r in components(links).collect()} == {1}
    assert components(links.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [30, 50, 95, 100])
def test_near_duplicates_at_other_similarities(spark, percent):
    random.seed(percent)
    pairs = []
    for i in range(0, 400, 2):  # two texts of 60 words that differ at the end
        words = [f"w{random.randrange(10**9)}" for _ in range(80)]
        pairs += [(i, words[:60]), (i + 1, words[:random.randint(30, 60)] + words[60:random.randint(60, 62)])]
    sets = [_shingles(" ".join(words), 1) for _, words in pairs]
    linked = {i for i in range(0, 400, 2) if 100 * len(sets[i] & sets[i + 1]) >= percent * len(sets[i] | sets[i + 1])}
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in pairs], "doc_id long, text string")
    found = near_duplicates(table, shingle_words=1, percent=percent).where("not kept").collect()
    assert {r.component_id for r in found} == linked
