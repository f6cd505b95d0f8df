"""The secret scan against plain regular expressions and labelled strings. All credentials are made up for these tests."""

import base64
import random
import re

import pytest

from eventlens.llm.credentials import find_secrets, labelled_strings, train_pairs

SCHEMA = "doc_id long, text string, secrets string, pair string, rank string"
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _known(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


@pytest.fixture(scope="module")
def words():
    random.seed(2)
    parts = ["tion", "er", "the", "an", "on", "ble", "re", "st", "in", "es", "un", "ge"]
    return ["".join(random.choices(parts, k=random.randint(1, 4))) for _ in range(3000)]


@pytest.fixture(scope="module")
def pairs(spark, words):
    docs = [(i, " ".join(random.choices(words, k=80)), "a", "b", "c") for i in range(150)]
    return train_pairs(labelled_strings(spark.createDataFrame(docs, SCHEMA)))


def test_known_kinds_equal_regular_expressions(spark, pairs):
    random.seed(8)
    pieces = ["token", "secret=token: abcdefgh", "Api_Key", "PASSWORD\"", "=", " : ", "'", " ", "é😀", "\n", "abc", "hunter2x", "x=",
              "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "AKIAAKIA", "0123456789abcdef", "deadbeef", ".", "-"]
    texts = ["".join(random.choices(pieces, k=random.randrange(25))) for _ in range(400)]
    texts += ["", None, " password=abcdef é" * 3000, "f" * 200_000, "ab " * 50_000]
    table = spark.createDataFrame([(i, text, "a", "b", "c") for i, text in enumerate(texts)] * 2, SCHEMA)
    found = find_secrets(table, pairs).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        assert [(s.start, s.rank, s.end) for s in r.secrets if s.kind != "random"] == _known(r.text or "")


def test_models_tell_random_strings_from_identifiers(spark, pairs, words):
    random.seed(6)
    keys = [base64.b64encode(random.randbytes(18)).decode() for _ in range(300)]
    names = [random.choice(["_", "-", "/", " "]).join(random.choices(words, k=4)) for _ in range(300)]
    numbers = ["".join(random.choices("0123456789", k=16)) for _ in range(50)]
    table = spark.createDataFrame([(i, f"é {text}.", "a", "b", "c") for i, text in enumerate(keys + names + numbers)], SCHEMA)
    found = {r.doc_id: r.secrets for r in find_secrets(table, pairs).collect()}
    assert sum(len(found[i]) == 1 and found[i][0].start == 2 and found[i][0].end == 26 for i in range(300)) >= 294
    assert sum(bool(found[i]) for i in range(300, 650)) <= 3


def test_without_documents_nothing_is_random(spark):
    empty = spark.createDataFrame([], SCHEMA)
    pairs = train_pairs(labelled_strings(empty))
    assert set(pairs) == {0.0} and find_secrets(empty, pairs).count() == 0
