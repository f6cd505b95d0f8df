import pytest

from eventlens.plans import landing, text
from eventlens.sources import delimited
from eventlens.sources.text import read_text, write_text

from oracle import assert_same, duck

CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.flat_map_split, text.FLAT_MAP_SPLIT_SQL),
    (text.word_count_running, text.WORD_COUNT_RUNNING_SQL),
    (text.window_tumbling_arrival, text.WINDOW_TUMBLING_ARRIVAL_SQL),
    (landing.ingest_delimited, landing.INGEST_DELIMITED_SQL),
    (landing.process_rows, landing.PROCESS_ROWS_SQL),
    (landing.union_all, landing.UNION_ALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    import os
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), sql)


def test_running_word_counts_across_blocks(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/word_lines.parquet").select("seq", "line")
    got = text.running_word_counts(text.split_words(lines), rows_per_block=50)
    assert_same(got.select("seq", "pos", "word", "running_count"), duck(sf_mid), text.WORD_COUNT_RUNNING_SQL)


def test_word_splitting_edges(spark):
    rows = [(1, "  a  b\tc "), (2, ""), (3, "   "), (4, "A a"), (5, "é é")]
    df = spark.createDataFrame(rows, "seq bigint, line string")
    got = sorted((r.seq, r.pos, r.word) for r in text.split_words(df).collect())
    assert got == [(1, 1, "a"), (1, 2, "b\tc"), (4, 1, "A"), (4, 2, "a"), (5, 1, "é"), (5, 2, "é")]


def test_delimited_reasons(spark):
    # Made-up landing lines covering each defect.
    rows = [(1, "sensor", "ws-1,10,5"), (2, "sensor", "ws-1,10"), (3, "sensor", "ws-1,10,5,,"),
            (4, "sensor", "ws-1, 10,5"), (5, "sensor", "ws-1,10,99999999999"), (6, "sensor", ""),
            (7, "order", "7,create,,100"), (8, "order", "7,pay,tx,100,extra"), (9, "sensor", "ws-1,-10,+5"),
            (10, "receipt", ",,"), (11, "login", "1,ip,fail,1x")]
    df = spark.createDataFrame(rows, "seq bigint, source string, line string")
    got = {r.seq: r.reason for r in delimited.classify(df).collect()}
    assert got == {1: None, 2: "short", 3: None, 4: "bad_number", 5: "bad_number", 6: "short", 7: None,
                   8: None, 9: None, 10: "short", 11: "bad_number"}
    orders = delimited.typed(delimited.classify(df), "order").orderBy("seq").collect()
    assert [(r.order_id, r.event_type, r.tx_id, r.ts) for r in orders] == [(7, "create", "", 100), (7, "pay", "tx", 100)]


def test_text_round_trip(spark, tmp_path):
    # Made-up lines with spaces, tabs, an empty line and a carriage return.
    values = ["a b", "", "  lead", "trail  ", "tab\there", "cr\rin", "ünï"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    path = str(tmp_path / "lines")
    write_text(df, path, files=3)
    assert sorted(r.value for r in read_text(spark, path).collect()) == sorted(values)


def test_write_ingested_reruns_the_same(spark, sf_small, tmp_path):
    out = str(tmp_path / "ingested")
    first = landing.write_ingested(spark, sf_small, out)
    snap = {k: sorted(map(tuple, spark.read.parquet(p).collect())) for k, p in first.items()}
    landing.write_ingested(spark, sf_small, out)
    again = {k: sorted(map(tuple, spark.read.parquet(p).collect())) for k, p in first.items()}
    assert snap == again
    status = landing.ingest_delimited(spark, sf_small)
    ok = status.filter("ok").count()
    assert sum(len(v) for k, v in snap.items() if k != "quarantine") == ok
    assert len(snap["quarantine"]) == status.count() - ok


def test_text_folder_as_batch_and_stream(spark, tmp_path):
    from eventlens.sinks.tables import preview_stream
    from eventlens.sources.text import read_text_stream
    # Made-up lines written as two files of one folder.
    folder = str(tmp_path / "in")
    write_text(spark.createDataFrame([("a b a",), ("",), ("b",)], "value string"), folder, files=2)
    counts = {r.word: r.occurrences for r in text.word_count_files(spark, folder).collect()}
    assert counts == {"a": 2, "b": 2}
    stream = read_text_stream(spark, folder)
    q = stream.writeStream.format("memory").queryName("lines_seen").option(
        "checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.value for r in spark.table("lines_seen").collect()) == ["", "a b a", "b"]
    preview = preview_stream(read_text_stream(spark, folder), label="lines")
    preview.processAllAvailable()
    preview.stop()
