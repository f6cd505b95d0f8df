import json
import os

import pytest

from eventlens.plans import delivery
from eventlens.sinks import keyvalue, writer

from oracle import assert_same, duck

CASES = [
    (delivery.sink_labelled, delivery.SINK_LABELLED_SQL),
    (delivery.sink_topic_json, delivery.SINK_TOPIC_JSON_SQL),
    (delivery.sink_kv_set, delivery.SINK_KV_SET_SQL),
    (delivery.sink_kv_hash, delivery.SINK_KV_HASH_SQL),
    (delivery.sink_search_index, delivery.SINK_SEARCH_INDEX_SQL),
    (delivery.sink_custom, delivery.SINK_CUSTOM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    sf = os.path.join(data_root, folder)
    assert_same(job(spark, sf), duck(sf), sql)


def test_labelled_rewrite_replaces_only_its_label(spark, sf_small, tmp_path):
    path = str(tmp_path / "out")
    first = delivery.sink_labelled(spark, sf_small, path=path).count()
    again = delivery.sink_labelled(spark, sf_small, labels=("keyed",), path=path)
    assert again.count() == first
    assert {r.label for r in again.select("label").distinct().collect()} == {"keyed", "rebalanced"}


def test_deliver_is_idempotent(spark, sf_small, tmp_path):
    class FileStore:
        """Key-value client made up for the test: each SET appends a line to a file of its own."""

        def __init__(self, folder):
            import uuid
            self.out = open(os.path.join(folder, f"{uuid.uuid4().hex}.txt"), "w", encoding="utf-8")

        def set(self, key, value):
            self.out.write(json.dumps([key, value]) + "\n")

        def close(self):
            self.out.close()

    rows = delivery.sink_kv_set(spark, sf_small)
    folder = str(tmp_path)
    keyvalue.deliver(rows, lambda: FileStore(folder), keyvalue.set_keys, batch_size=7)
    keyvalue.deliver(rows, lambda: FileStore(folder), keyvalue.set_keys, batch_size=7)
    writes = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            writes.extend(tuple(json.loads(line)) for line in f)
    state = dict(writes)
    assert len(writes) == 2 * rows.count()
    assert state == {r.key: r.value for r in rows.collect()}


def test_writer_removes_partial_file_on_failure(tmp_path):
    w = writer.JsonLinesWriter(str(tmp_path))
    w.open(0, 0)
    w.close(RuntimeError("made-up failure"))
    assert os.listdir(tmp_path) == []


def test_hash_and_bulk_writers(spark, sf_small, tmp_path):
    class Recorder:
        """Store client made up for the test: records each call as a JSON line in a file of its own."""

        def __init__(self, folder):
            import uuid
            self.out = open(os.path.join(folder, f"{uuid.uuid4().hex}.txt"), "w", encoding="utf-8")

        def hset(self, name, field, value):
            self.out.write(json.dumps(["hset", name, field, value]) + "\n")

        def bulk(self, actions):
            self.out.write(json.dumps(["bulk", len(actions), actions]) + "\n")

        def close(self):
            self.out.close()

    folder = str(tmp_path)
    hashes = delivery.sink_kv_hash(spark, sf_small)
    docs = delivery.sink_search_index(spark, sf_small)
    keyvalue.deliver(hashes, lambda: Recorder(folder), keyvalue.set_hash_fields, batch_size=50)
    keyvalue.deliver(docs, lambda: Recorder(folder), keyvalue.bulk_index, batch_size=40)
    calls = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            calls.extend(json.loads(line) for line in f)
    hset = {(c[1], c[2]): c[3] for c in calls if c[0] == "hset"}
    assert hset == {(r.hash, r.field): r.value for r in hashes.collect()}
    bulks = [c for c in calls if c[0] == "bulk"]
    assert all(n <= 40 for _, n, _ in bulks)
    indexed = {(a["index"], a["id"]): a["source"] for _, _, acts in bulks for a in acts}
    assert indexed == {(r["index"], r["doc_id"]): r["source"] for r in docs.collect()}
