"""Document fingerprints that scale with the text, in DataFrame functions only.

A fingerprint holds every shingle hash below a fixed threshold, and at least
the smallest few, so it is complete up to a known bound. Two fingerprints are
compared on the part that both hold completely. The union of two fingerprints
is that of the joined texts, and a short text can be found inside a long one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5  # words
SHARE = 16  # one shingle hash in so many lies below the threshold
LEAST = 24  # hashes that a text keeps at least, if it has as many shingles
SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
THRESHOLD = LOWEST + (1 << 64) // SHARE
ROWS_PER_BLOCK, BLOCKS = 4000, 10_000


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out one time only."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column) -> Column:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle, a blank one none."""
    clean = F.btrim(F.translate(text, UPPER, LOWER), F.lit(SPACE))
    words = F.transform(F.filter(F.split(clean, f"[{SPACE}]+"), lambda word: word != ""), lambda word: F.xxhash64(word))
    places = lambda words: F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    rolled = lambda words: F.transform(places(words), lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(SHINGLE))))
    return _once(words, lambda words: F.when(F.size(words) > 0, F.array_sort(F.array_distinct(rolled(words)))).otherwise(F.array().cast("array<long>")))


def sketch(text: Column) -> Column:
    """(hashes, bound): the hashes kept, and up to where they are all of the text's."""
    def bounded(hashes: Column) -> Column:
        count = F.greatest(F.size(F.filter(hashes, lambda x: x < THRESHOLD)), F.lit(LEAST))
        kept = F.slice(hashes, F.lit(1), count)
        return F.struct(kept.alias("hashes"), F.when(F.size(hashes) <= count, F.lit(HIGHEST)).otherwise(
            F.greatest(F.lit(THRESHOLD - 1), F.element_at(kept, -1))).alias("bound"))
    return _once(shingle_hashes(F.coalesce(text, F.lit(""))), bounded)


def fingerprint(made: Column) -> Column:
    """A sketch as text: its bound, a colon, and its hashes, in hexadecimal digits."""
    return F.concat(F.hex(made["bound"]), F.lit(":"), F.array_join(F.transform(made["hashes"], lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has; 1 for two blank texts."""
    def compared(both: Column) -> Column:
        a, b = (F.filter(both[name], lambda h: h <= both["bound"]) for name in ("a", "b"))
        smaller = F.least(F.size(a), F.size(b))
        return F.when(both["a"] == both["b"], 1.0).when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / smaller)
    return _once(F.struct(one["hashes"].alias("a"), other["hashes"].alias("b"), F.least(one["bound"], other["bound"]).alias("bound")), compared)


def with_next(docs: DataFrame, id_column: str, columns: list[str], tie: str) -> DataFrame:
    """Add ``next_<column>`` from the row of the next higher id; the last row gets the first one's.

    Rows move once, into blocks of neighbouring ids. The blocks' first ids are
    quantiles, so they are ids that occur; their rows also go to the block
    before. Rows of one id are ordered by ``tie``.
    """
    at = F.coalesce(F.col(id_column).cast("long"), F.lit(LOWEST))
    rows = docs.count()
    blocks = min(rows // ROWS_PER_BLOCK + 1, BLOCKS)
    firsts = docs.agg(F.min(at), F.percentile_approx(at, [i / blocks for i in range(blocks)], 10 * BLOCKS)).first()
    firsts = sorted({firsts[0], *(firsts[1] or [])}) if rows else [0]
    bounds = F.lit(firsts) if len(firsts) > 1 else F.array(F.lit(firsts[0]))
    block = F.size(F.filter(bounds.cast("array<long>"), lambda first: first <= at))
    own, before = F.struct(block.alias("block"), F.lit(False).alias("extra")), F.struct(
        F.when(block == 1, len(firsts)).otherwise(block - 1).alias("block"), F.lit(True).alias("extra"))
    placed = docs.withColumn("_at", F.explode(F.when(F.array_contains(bounds.cast("array<long>"), at), F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.block").orderBy("_at.extra", id_column, tie)
    return placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not _at.extra").drop("_at")


def compare_neighbours(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced by the next text's start.

    The last floor(n / 2) characters give way to as many from the start of the
    text with the next higher id (the first text follows the last). Returns
    the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and how alike the fingerprint is to the edited
    text's (``near_edited``) and to the next text's (``near_next``).

    Null texts count as empty. Rows without an id come first; rows of one id
    follow each other by a hash of their text. Other columns are ignored.
    """
    docs = docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))
    docs = docs.withColumn("sketch", sketch(F.col("text"))).withColumn("tie", F.xxhash64("text"))
    docs = with_next(docs, id_column, ["text", "sketch"], "tie")
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    return (
        docs.select(id_column, "sketch", "next_sketch", size.cast("long").alias("n_chars"), edited.alias("edited"))
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select(id_column, "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("sketch")).alias("fingerprint"),
                fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"), likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
    )
