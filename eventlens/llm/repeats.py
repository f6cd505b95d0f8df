"""Cut passages that a corpus has shown before, as a suffix array would find them.

Equal strings are brought together by sorting positions with the rank of the
text that follows, and the compared length grows until a position is unique
or the length is reached. Sorting every byte position would move many times
the corpus. So the first sort takes one position for each run of windows: the
place of the smallest short string in them, which is the same wherever a
window occurs again. The stretch of text around it is compared as a whole.
Only where stretches with the same short string differ, at the edges of
repeats, do single positions go on, first with the rank of half a window,
then with that of the half behind it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.presence import maybe_present, presence_table
from eventlens.llm.setup import prepare, settle
from eventlens.llm.textrows import byte_codes, byte_windows, flat, pieces, sliding_least, spans, spread

SLICE = 1 << 19  # text bytes searched at a time; a search holds about 60 times as many
PLACE = np.uint64((1 << 30) - 1)  # the largest text has a gigabyte
STRETCHES = "id long, key long, place long, print long, stretch long"
# Bits of a stretch's place, from the top: first window start, number of
# windows, repeated within its slice, hashes of the text before and behind the
# short string. Sorting by place sorts by window start.
LOW, COUNT, AGAIN, BEFORE, BEHIND = 33, 25, 24, 12, 0
NEAR = (1 << 12) - 1
WINDOWS = (1 << 8) - 1


def _starts(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """True for each byte at which a window of ``length`` bytes of one text starts."""
    edge = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= length)
    edge[offsets[long]] += 1
    edge[offsets[long + 1] - length + 1] -= 1
    return np.cumsum(edge[:-1]) > 0


def _keys(batch: pa.RecordBatch, shared_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, keys): a key tells texts of one id apart and is 0 where an id surely has one text."""
    ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "key"))
    return ids, np.where(maybe_present(shared_ids, ids), keys, 0)


def _anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest short string in each window; the first of equal ones."""
    ranked = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    return (sliding_least(ranked, width) & PLACE).astype(np.int64)


def _stretches(length: int, shared_ids: np.ndarray):
    """Each text's runs of windows that share their smallest short string."""
    short = length // 3

    def read(batches):
        for batch in pieces(batches, "text", SLICE):
            data, offsets = flat(batch.column("text"))
            valid = _starts(data, offsets, length)
            if not valid.any():
                continue
            grams = byte_windows(data, short)
            anchor = _anchors(grams, length - short + 1)
            valid = valid[:len(anchor)]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | ~valid[:-1]
            low = np.flatnonzero(new & valid)
            last = np.ones(len(anchor), bool)
            last[:-1] = new[1:] | ~valid[1:]
            high = np.flatnonzero(last & valid)
            stretch = spans(data, low, high + length, byte_codes())
            prints = grams[anchor[low]]
            owner = np.searchsorted(offsets, low, "right") - 1
            ids, keys = _keys(batch, shared_ids)
            # Of equal stretches in this slice only the earliest is compared with the rest of the corpus.
            rank = np.unique(np.stack([ids, keys], axis=1), axis=0, return_inverse=True)[1].ravel()
            start = low - offsets[owner]
            order = np.lexsort((start, rank[owner], stretch))
            begins = np.flatnonzero(np.append(True, stretch[order[1:]] != stretch[order[:-1]]))
            earliest = order[np.repeat(begins, np.diff(np.append(begins, len(order))))]
            again = np.empty(len(low), bool)  # a repeated row shares its place with the first
            again[order] = (rank[owner[order]] != rank[owner[earliest]]) | (start[order] != start[earliest])
            prints[again] = spread(stretch[again] + low[again].astype(np.uint64))  # settled: spread them out
            place = (start << LOW) | (high - low + 1 << COUNT) | (again.astype(np.int64) << AGAIN)
            for bits, at, inside in ((BEFORE, anchor[low] - short, anchor[low] - short >= offsets[owner]),
                                     (BEHIND, anchor[low] + short, anchor[low] + 2 * short <= offsets[owner + 1])):
                near = np.where(inside, grams[np.where(inside, at, 0)], spread(start.astype(np.uint64)))
                place |= (near & np.uint64(NEAR)).astype(np.int64) << bits
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[owner]), pa.array(keys[owner]), pa.array(place), pa.array(prints.view(np.int64)), pa.array(stretch.view(np.int64)),
            ], ["id", "key", "place", "print", "stretch"])
    return read


def _positions(length: int):
    """The single window starts of the listed stretches, with the hashes of both halves.

    A window that holds all that stands before the short string (or behind it)
    is left out where no other stretch has the same there.
    """
    half, short = length // 2, length // 3

    def read(batches):
        for batch in pieces(batches, "text", SLICE):
            data, offsets = flat(batch.column("text"))
            grams, rest = byte_windows(data, half), byte_windows(data, length - half)
            edges = batch.column("edges")
            cuts = edges.value_lengths().to_numpy(zero_copy_only=False)
            low, n = (edges.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            owner = np.repeat(np.repeat(np.arange(batch.num_rows), cuts), n)
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            whole = at + offsets[owner]
            anchor = _anchors(byte_windows(data, short), length - short + 1)[whole]
            before, behind = (np.repeat(edges.flatten().field(i).to_numpy(zero_copy_only=False), n) for i in (2, 3))
            open_ = (before | (whole > anchor - short)) & (behind | (whole + length < anchor + 2 * short))
            owner, at, whole = owner[open_], at[open_], whole[open_]
            ids, keys = batch.column("id").to_numpy(zero_copy_only=False), batch.column("key").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[owner]), pa.array(keys[owner]), pa.array(at.astype(np.int32)),
                pa.array(grams[whole].view(np.int64)), pa.array(rest[whole + half].view(np.int64)),
            ], ["id", "key", "low", "half", "other"])
    return read


def _listed(table: np.ndarray, shared_ids: np.ndarray, wanted: bool):
    """Rows whose document may be in the table's source, or those that surely aren't; with settled keys."""
    def read(batches):
        for batch in batches:
            ids, keys = _keys(batch, shared_ids)
            batch = batch.set_column(batch.schema.get_field_index("key"), "key", pa.array(keys))
            found = maybe_present(table, ids ^ keys) == wanted
            if found.any():
                yield batch.filter(pa.array(found))
    return read


def _cutter(length: int, whole_characters: bool):
    """Remove the windows that start at the listed places from each text; without ``spans`` nothing goes."""
    def cut(batches):
        for batch in pieces(batches, "text", SLICE):
            data, offsets = flat(batch.column("text"))
            edge = np.zeros(len(data) + 1, np.int32)
            if "spans" in batch.schema.names:
                lists = batch.column("spans")
                found = lists.flatten()
                owner = np.repeat(np.arange(batch.num_rows), lists.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
                low, n = (found.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                low = low + offsets[owner]
                np.add.at(edge, low, 1)
                np.add.at(edge, low + n + length - 1, -1)
            gone = np.cumsum(edge[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            firsts = offsets[:-1][np.diff(offsets) > 0]
            begins[firsts] = gone[firsts]
            count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
            removed = count(gone)
            kept = data[~gone]
            ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)])
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(kept.tobytes())])
            if whole_characters:
                texts = pa.array([text.as_py().decode("utf-8", "ignore").encode() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), texts.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(removed), pa.array(count(begins))],
                ["row", "kept_bytes", "n_bytes", "n_removed", "n_spans"])
    return cut


def cut_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text",
                whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means in a document of smaller id, or before it in the same
    document; strings are judged on the given texts, not on what is left, and
    never cross two documents. Every row of ``docs`` stays, with its columns
    other than the text, and gets ``kept_bytes`` (what is left, as UTF-8
    bytes, possibly cut inside a character), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs). With ``whole_characters``, characters
    of which a part was removed are left out of ``kept_bytes``.

    Null and empty texts give 0 bytes. Rows without an id come first. Equal
    rows count as one document, so a repeated row does not remove itself;
    different texts under one id are ordered by a hash. Columns of the four
    new names are replaced.
    """
    if not 3 <= length <= 360:
        raise ValueError("length must be between 3 and 360 bytes")
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.drop("kept_bytes", "n_bytes", "n_removed", "n_spans")
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(place.alias("id"), F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))

    several = texts.groupBy("id").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    shared_ids = presence_table(several, "id")

    same = Window.partitionBy("print", "stretch").orderBy("id", "key", "place")
    alike = Window.partitionBy("print")
    bits = lambda at, mask: F.shiftright("place", at).bitwiseAND(F.lit(mask))
    differ = lambda window: F.min("fresh").over(window) != F.max("fresh").over(window)
    compared = settle(
        texts.mapInArrow(_stretches(length, shared_ids), STRETCHES).repartition("print")
        .withColumn("repeated", (bits(AGAIN, 1) == 1) | (F.first(F.struct("id", "key", "place")).over(same) != F.struct("id", "key", "place")))
        .withColumn("fresh", F.when(~F.col("repeated"), F.col("stretch"))).withColumn("mixed", differ(alike)).where("repeated or mixed")
        # A window holds the short string and what stands before or behind it: without either in common there is no shared window.
        .withColumn("before", bits(BEFORE, NEAR)).withColumn("behind", bits(BEHIND, NEAR))
        .withColumn("like_before", differ(Window.partitionBy("print", "before"))).withColumn("like_behind", differ(Window.partitionBy("print", "behind")))
        .withColumn("edge", ~F.col("repeated") & (F.col("like_before") | F.col("like_behind")))
        .where("repeated or edge")
        .withColumn("span", F.struct(F.shiftright("place", LOW).cast("int").alias("low"), bits(COUNT, WINDOWS).cast("int").alias("n")))
        .groupBy("id", "key")
        .agg(F.collect_list(F.when(F.col("repeated"), F.col("span"))).alias("spans"),
             F.collect_list(F.when(F.col("edge"), F.struct("span.*", "like_before", "like_behind"))).alias("edges"))
    )
    document = F.col("id").bitwiseXOR(F.col("key"))
    edges = compared.where(F.size("edges") > 0).select("id", "key", "edges")
    positions = (
        texts.mapInArrow(_listed(presence_table(edges, document), shared_ids, True), "id long, key long, text string")
        .dropDuplicates(["id", "key"]).join(edges, ["id", "key"])
        .mapInArrow(_positions(length), "id long, key long, low int, half long, other long")
    )
    half = Window.partitionBy("half")
    whole = Window.partitionBy("half", "other").orderBy("id", "key", "low")
    single = (
        positions.withColumn("n", F.count("*").over(half)).where("n > 1")
        .withColumn("earliest", F.first(F.struct("id", "key", "low")).over(whole)).where("earliest <> struct(id, key, low)")
        .groupBy("id", "key").agg(F.collect_list(F.struct("low", F.lit(1).alias("n"))).alias("spans"))
    )
    found = settle(
        compared.select("id", "key", "spans").union(single).where(F.size("spans") > 0)
        .groupBy("id", "key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    rest = [c for c in docs.columns if c != text_column]
    marked = docs.select(F.struct(*rest).alias("row"), place.alias("id"), F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    kind = marked.schema["row"].dataType.simpleString()
    table = presence_table(found, document)
    listed = marked.mapInArrow(_listed(table, shared_ids, True), f"row {kind}, id long, key long, text string")
    cut, others = _cutter(length, whole_characters), _listed(table, shared_ids, False)
    made = f"row {kind}, kept_bytes binary, n_bytes long, n_removed long, n_spans long"
    # One Python step in each stage: every further one keeps a worker process of its own in each core's memory.
    return (
        listed.join(found, ["id", "key"], "left").select("row", "text", "spans").mapInArrow(cut, made)
        .union(marked.mapInArrow(lambda batches: cut(others(batches)), made))
        .select("row.*", "kept_bytes", "n_bytes", "n_removed", "n_spans")
    )


def kept_texts(cut: DataFrame, text_column: str = "text") -> DataFrame:
    """Turn ``kept_bytes`` of whole characters into text."""
    return cut.withColumn(text_column, F.make_valid_utf8(F.col("kept_bytes").cast("string"))).drop("kept_bytes")
