"""Each stage of the corpus pipeline on rows made up for these tests: nulls, repeated rows, extra columns, empty tables."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, kept string, key long"


@pytest.fixture(scope="module")
def words():
    random.seed(21)
    return ["".join(random.choices("abcdefghimnorstu", k=random.randint(3, 8))) for _ in range(900)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, words):
    """Benchmark items, one of a single common word, and labels of mild insults."""
    path = str(tmp_path_factory.mktemp("tables"))
    items = [("long", " ".join(words[:14])), ("short", words[20]), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _table(spark, texts):
    return spark.createDataFrame([(i, text, None, "s", len(text or ""), "r", "k", i) for i, text in texts], SCHEMA)


def _ids(rows):
    return sorted((r.doc_id for r in rows.collect()), key=lambda i: (i is None, i))


@pytest.mark.parametrize("name,stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_stages_keep_clean_rows_and_their_columns(spark, folder, words, name, stage):
    say = lambda: " ".join(random.sample(words[30:], 60))
    texts = [(i, say()) for i in range(12)] + [(12, None), (13, ""), (14, " \n"), (15, "One"), (None, say())]
    found = stage(spark, _table(spark, texts), folder)
    assert _ids(found) == [*range(16), None]
    assert found.columns[:8] == [column.split()[0] for column in SCHEMA.split(", ")]
    kept = {r.doc_id: r for r in found.collect()}
    assert all(kept[i].text == text and kept[i].row == "r" and kept[i].key == i for i, text in texts)
    assert stage(spark, _table(spark, texts).limit(0), folder).count() == 0


def test_toxic_documents_go(spark, folder, words):
    texts = [(i, " ".join(random.sample(words, 20) + (["blockhead", "numbskull"] if i % 4 == 0 else []))) for i in range(200)]
    assert _ids(pipeline.drop_toxic(spark, _table(spark, texts), folder)) == [i for i in range(200) if i % 4]


def test_one_of_each_group_of_near_copies_stays(spark, folder, words):
    one = random.sample(words, 80)
    texts = [(5, " ".join(one)), (3, " ".join(one[:-1])), (9, " ".join(one)), (4, "Other text."), (3, " ".join(one[:-1]))]
    assert _ids(pipeline.keep_one_of_near_copies(spark, _table(spark, texts), folder)) == [3, 4]


def test_a_passage_stays_where_it_came_first(spark, folder, words):
    shared = " ".join(words[100:160])
    found = pipeline.cut_repeated_passages(spark, _table(spark, [(1, f"a {shared} b"), (2, f"x{shared}y")]), folder)
    assert {(r.doc_id, r.text, r.n_chars) for r in found.collect()} == {(1, f"a {shared} b", len(shared) + 4), (2, "xy", 2)}


def test_passages_are_cut_in_one_python_step_a_stage(spark, folder, words):
    """Each step in a row holds a worker process of its own, which stays in memory for the stages after it."""
    plan = pipeline.cut_repeated_passages(spark, _table(spark, [(1, " ".join(words[:60])), (2, "\u00e9" * 70)]), folder)
    lines = plan._jdf.queryExecution().executedPlan().toString().splitlines()
    depth, steps = [], []  # Python steps above each line since the last shuffle
    for line in lines:
        indent = len(line) - len(line.lstrip(" :+-*()0123456789"))
        while depth and depth[-1][0] >= indent:
            depth.pop()
        above = depth[-1][1] if depth else 0
        depth.append((indent, 0 if "Exchange" in line else above + ("MapInArrow" in line)))
        steps.append(depth[-1][1])
    assert max(steps) == 1


def test_characters_cut_in_part_go(spark, folder):
    text = "\u00e9" * 70  # 140 bytes: the strings from the third byte on came before
    found = {r.doc_id: r.text for r in pipeline.cut_repeated_passages(spark, _table(spark, [(1, "a" + text), (2, text), (3, None)]), folder).collect()}
    assert found[2] == "" and found[3] is None and set(found[1]) == {"a", "\u00e9"}


def test_a_common_word_of_the_benchmark_drops_nothing(spark, folder, words):
    texts = [(1, " ".join(words[30:60] + words[2:13])), (2, " ".join(words[19:60])), (3, words[20]), (4, " ".join(words[2:11]))]
    assert _ids(pipeline.drop_contaminated(spark, _table(spark, texts), folder)) == [2, 4]
