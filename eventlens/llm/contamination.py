"""Find passages of a benchmark in a corpus by winnowed fingerprints.

The fingerprint of a window of words is the smallest hash of the short word
runs in it. Equal windows have equal fingerprints, so every shared passage of
a window's length is found. Windows of the corpus whose fingerprint a bit
table doesn't rule out are joined with those of the benchmark and extended to
the full window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.presence import maybe_present, presence_table
from eventlens.llm.setup import prepare
from eventlens.llm.textrows import NON_WORD_ASCII, flat, pieces, sliding_least, windows, words

RUN = 5  # words hashed together for a fingerprint
ITEM_ROWS = "item string, size int, print long, whole long"
HIT = "struct<size:int,print:long,whole:long,start:int>"


def _prints(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, hash of the whole window) for every ``size`` consecutive words."""
    whole = windows(hashes, size)
    return (sliding_least(windows(hashes, RUN), size - RUN + 1) if size > RUN else whole), whole


def _item_windows(size: int):
    def read(batches):
        for batch in pieces(batches, "text"):
            hashes, _, _, first = words(*flat(batch.column("text")), NON_WORD_ASCII)
            for item, a, b in zip(batch.column("item"), first[:-1].tolist(), first[1:].tolist()):
                if b > a:
                    length = min(size, b - a)
                    least, whole = _prints(hashes[a:b], length)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([item.as_py()] * len(whole), pa.string()), pa.array([length] * len(whole), pa.int32()),
                        pa.array(least.view(np.int64)), pa.array(whole.view(np.int64))], ["item", "size", "print", "whole"])
    return read


def _document_windows(sizes: list[int], table: np.ndarray):
    """Word counts, and the windows whose fingerprint may be one of the benchmark's."""
    def read(batches):
        for batch in pieces(batches, "text"):
            hashes, _, _, first = words(*flat(batch.column("text")), NON_WORD_ASCII)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            found = []
            for size in sizes:
                least, whole = _prints(hashes, size)
                at = np.flatnonzero(maybe_present(table, least.view(np.int64)))
                at = at[owner[at] == owner[at + size - 1]]  # not across two texts
                found.append(np.stack([at, np.full(len(at), size), least[at].view(np.int64), whole[at].view(np.int64)]))
            at, size, least, whole = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
            order = np.argsort(at, kind="stable")
            at, size, least, whole = at[order], size[order], least[order], whole[order]
            start = at - first[owner[at]]
            hits = pa.StructArray.from_arrays(
                [pa.array(size, pa.int32()), pa.array(least), pa.array(whole), pa.array(start, pa.int32())], ["size", "print", "whole", "start"])
            cuts = np.searchsorted(at, first).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.diff(first)), pa.ListArray.from_arrays(cuts, hits)], ["row", "n_words", "hits"])
    return read


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id",
                      item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Per document, the words inside any benchmark window and the items they come from.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. A benchmark item gives each run of ``window`` words, or all
    its words if it has fewer. Returns, for every row of ``docs``, the id,
    ``row_key`` (xxhash64 of id and text), ``n_words``, ``n_hit`` (words inside an occurrence), ``longest`` (words of the
    longest window found) and ``items`` (sorted distinct item ids as strings).

    Null and empty texts have no words and no hits; items without words match
    nothing. Items without an id count as hits but aren't listed. Repeated
    rows get equal answers. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    bench = (
        items.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
        .mapInArrow(_item_windows(window), ITEM_ROWS).distinct().checkpoint()
    )
    sizes = sorted(row.size_ for row in bench.select(F.col("size").alias("size_")).distinct().collect())  # ``window`` values at most
    identity = F.struct(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("key"))
    read = (
        docs.select(identity.alias("row"), F.col(text_column).alias("text"))
        .mapInArrow(_document_windows(sizes, presence_table(bench, "print")),
                    f"row struct<id:{docs.schema[id_column].dataType.simpleString()},key:long>, n_words long, hits array<{HIT}>")
        .select("row.id", "row.key", "n_words", "hits").checkpoint()
    )
    hits = read.select("id", "key", F.explode("hits").alias("h")).select("id", "key", "h.*")
    window_keys = ["size", "print", "whole"]
    before = Window.partitionBy("id", "key").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = (
        hits.join(bench.select(*window_keys).distinct(), window_keys, "left_semi")
        .withColumn("new", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))))
        .groupBy("id", "key").agg(F.sum("new").alias("n_hit"), F.max("size").alias("longest"))
    )
    named = (
        hits.select("id", "key", *window_keys).distinct().join(bench, window_keys)
        .groupBy("id", "key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    same = lambda other: F.col("d.id").eqNullSafe(F.col(f"{other}.id")) & (F.col("d.key") == F.col(f"{other}.key"))
    return (
        read.alias("d").join(covered.alias("c"), same("c"), "left").join(named.alias("n"), same("n"), "left")
        .select(F.col("d.id").alias(id_column), F.col("d.key").alias("row_key"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("longest", F.lit(0)).alias("longest"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
