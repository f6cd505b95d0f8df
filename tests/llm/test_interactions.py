"""The filter audit against a plain simulation of every order, on rows made up for these tests."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from eventlens.llm.interactions import audit_filters, flag_possible_repeats

SCHEMA = "doc_id long, text string, source string, part string, possible string, mask string, code string"
LABELS = "doc_id long, quality int, toxic int, part string"


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    say = lambda n, of=400: " ".join(f"w{random.randrange(of)}" for _ in range(n))
    texts = [say(random.choice([3, 49, 50, 80]), random.choice([20, 90, 4000])) for _ in range(60)]
    texts += [texts[0]] * 30 + [texts[1].upper()] * 3 + ["A b", "", None, "", " \t\n", "x | y", "é" * 40 + " ÀÉ", say(30_000)]
    out = [(i, text, random.choice(["a", "b", "", None])) for i, text in enumerate(texts)]
    random.shuffle(out)
    return [*out, out[0], out[7], (None, texts[0], "a"), (None, None, None)]


def _expected(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(least.get(text or "", i), i)
    failed = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and least[text] < i}
        failed.append((source or "", i, {name for name, bad in fails.items() if bad}))
    shapley, out = Counter(), {}
    for part in {part for part, _, _ in failed}:
        mine = [(i, f) for p, i, f in failed if p == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_every_order_equals_simulation(spark, rows):
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 90, 3)] + [(3, None, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*row, "p", "q", "m", "c") for row in rows], SCHEMA).repartition(5)
    found = audit_filters(docs, spark.createDataFrame([(*row, "p") for row in labels], LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == _expected(rows, labels)
    assert len(found) == 600 * len({source or "" for _, _, source in rows})


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame([(*row, "p", "q", "m", "c") for row in rows], SCHEMA)
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audit_filters(docs, labels).where("good_lost > 0 or toxic_lost > 0").count() == 0


def test_prepass_never_clears_a_repeat_and_clears_most_others(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('text ', least(id, 15000)) as text")
    found = flag_possible_repeats(docs).groupBy("possible", (docs.doc_id >= 15000).alias("repeated")).count().collect()
    count = {(r.possible, r.repeated): r["count"] for r in found}
    assert (False, True) not in count
    assert count.get((True, False), 0) < 1500
