"""Near-duplicate documents: similarity sketches, banding, exact verification.

Documents are compared as sets of word shingles. Documents with equal sets
form one class; only classes are sketched and compared, so exact copies cost
nothing beyond their own row. Classes that share a band of their sketches are
candidates. Every link is confirmed on the full sets.

A large bucket never becomes all its pairs. First each member is compared
with the bucket's most central one. Then only members of different components
are paired, and only if a bit signature leaves a link possible: a shingle
toggles one bit, so two signatures can't differ in more bits than the sets in
shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.graph import components
from eventlens.llm.presence import maybe_present, presence_table
from eventlens.llm.setup import prepare
from eventlens.llm.sketch import band_keys, similarity_sketch
from eventlens.llm.textrows import flat, pieces, shingles, spread, words

MISSED = 1 / 60_000  # pairs at the lowest similarity that share no band, at most
SIGNATURE = 16  # 64-bit words of a bit signature
SIGNED = "id long, row_key long, n_shingles long, set_id binary, slot long, bands array<long>, signature array<long>"


def band_shape(percent: int) -> tuple[int, int]:
    """(rows, bands) of a sketch that finds pairs with a similarity of ``percent`` or more.

    A pair at that similarity shares about every third band.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent lies between 1 and 100")
    if percent == 100:
        return 1, 1
    rows = min(max(int(math.log(0.3) / math.log(percent / 100)), 1), 20)
    return rows, math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** rows))


def _set_ids(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 128-bit identity of each set, as pairs of 64-bit values."""
    out = np.zeros((len(first) - 1, 2), np.uint64)
    for i, salt in enumerate((0x8CB92BA72F3D8DD7, 0x5851F42D4C957F2D)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread(elements ^ np.uint64(salt)), dtype=np.uint64)])
        out[:, i] = spread(sums[first[1:]] - sums[first[:-1]])
    return out


def _signatures(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, bits that its elements toggle."""
    sets = len(first) - 1
    owner = np.repeat(np.arange(sets), np.diff(first))
    bits = np.bincount(owner * (SIGNATURE * 64) + (elements >> np.uint64(54)).astype(np.int64), minlength=sets * SIGNATURE * 64)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64).reshape(sets, SIGNATURE)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))


def _signer(size: int, rows: int, bands: int):
    def sign(batches):
        for batch in pieces(batches, "text"):
            hashes, _, _, first = words(*flat(batch.column("text")))
            elements, first = shingles(hashes, first, size)
            ids = _set_ids(elements, first)
            keys = band_keys(similarity_sketch(elements, first, rows * bands), rows)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("row_key"), pa.array(np.diff(first)),
                pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(ids[:, 0].view(np.int64)),
                _lists(keys.view(np.int64)), _lists(_signatures(elements, first)),
            ], ["id", "row_key", "n_shingles", "set_id", "slot", "bands", "signature"])
    return sign


def _set_reader(size: int, table: np.ndarray):
    """The full shingle sets of those documents whose class may be in a pair."""
    def read(batches):
        for batch in pieces(batches, "text"):
            hashes, _, _, first = words(*flat(batch.column("text")))
            elements, first = shingles(hashes, first, size)
            ids = _set_ids(elements, first)
            at = np.flatnonzero(maybe_present(table, ids[:, 0].view(np.int64)) & (np.diff(first) > 0))
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i].tobytes() for i in at], pa.binary()),
                pa.array([elements[first[i]:first[i + 1]].tobytes() for i in at], pa.binary()),
            ], ["set_id", "elements"])
    return read


def _confirmer(percent: int):
    def confirm(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _possible(percent: int):
    """False where the sizes or bit signatures of two sets rule a link out."""
    apart = sum((F.bit_count(F.col("p.signature")[i].bitwiseXOR(F.col("q.signature")[i])) for i in range(SIGNATURE)), F.lit(0))
    total = F.col("p.n_shingles") + F.col("q.n_shingles")
    # shared = (total - apart) / 2 at most, and all = total - shared
    return (100 + percent) * (total - apart) >= 2 * percent * total


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id_column``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links), ``kept`` (the document is that smallest one) and
    ``row_key`` (xxhash64 of id and text), a row for every row of ``docs``;
    other columns are ignored.

    Words are runs of non-whitespace, A-Z lower-cased. A shorter text is one
    shingle. Null, empty and blank texts have no shingles and stay alone.
    Repeated rows get equal answers. A row without an id is linked like any
    other but never names a component; alone, its component is null.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text_column).alias("row_key"), F.col(text_column).alias("text"))
    signed = docs.mapInArrow(_signer(shingle_words, *band_shape(percent)), SIGNED).checkpoint()

    classes = (
        signed.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
             F.first("slot").alias("slot"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    # The likest other set has one shingle more. Where that is too far off, the set is linked with nothing.
    linkable = 100 * F.col("n_shingles") >= percent * (F.col("n_shingles") + 1)
    members = classes.where(linkable).select("set_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(sizes, "band").checkpoint()  # buckets of at least two classes
    # The member that meets the most others over all its buckets lies in the middle of a group of copies.
    middle = shared.groupBy("set_id").agg(F.sum("n").alias("met"))
    leaders = shared.join(middle, "set_id").groupBy("band").agg(F.max(F.struct("met", "set_id"))["set_id"].alias("leader"))
    shared = shared.drop("n").join(leaders, "band").checkpoint()

    facts = classes.select("set_id", "slot", "n_shingles", "signature")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = (
            pairs.alias("pair").join(facts.alias("p"), F.col("a") == F.col("p.set_id"))
            .join(facts.alias("q"), F.col("b") == F.col("q.set_id")).where(_possible(percent))
            .select("a", "b", F.col("p.slot").alias("s"), F.col("q.slot").alias("t")).checkpoint()
        )
        table = presence_table(pairs.select(F.explode(F.array("s", "t")).alias("slot")), "slot")
        sets = docs.mapInArrow(_set_reader(shingle_words, table), "set_id binary, elements binary")
        sets = sets.groupBy("set_id").agg(F.first("elements").alias("elements")).checkpoint()
        return (
            pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(_confirmer(percent), "a binary, b binary")
        )

    first = components(confirmed(shared.where("set_id <> leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()))

    rest = (
        shared.join(first.toDF("set_id", "root"), "set_id", "left")
        .select("band", "set_id", F.coalesce("root", "set_id").alias("root"))
    )
    mixed = rest.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    rest = rest.join(mixed, "band").join(facts.drop("slot"), "set_id").checkpoint()
    across = (
        rest.alias("p").join(rest.alias("q"), (F.col("p.band") == F.col("q.band")) & (F.col("p.set_id") < F.col("q.set_id"))
                             & (F.col("p.root") != F.col("q.root")) & _possible(percent))
        .select(F.col("p.set_id").alias("a"), F.col("q.set_id").alias("b")).distinct()
    )
    roots = components(first.toDF("a", "b").union(confirmed(across))).toDF("set_id", "root")

    grouped = classes.join(roots, "set_id", "left").select("set_id", "least", "copies", F.coalesce("root", "set_id").alias("root")).checkpoint()
    lowest = grouped.groupBy("root").agg(F.min("least").alias("component_id"), F.sum("copies").alias("copies")).where("copies > 1")
    named = grouped.select("set_id", "root").join(lowest, "root").select("set_id", "component_id").checkpoint()
    component = F.coalesce("component_id", "id")
    return signed.select("id", "row_key", "n_shingles", "set_id").join(named, "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"), "row_key")
