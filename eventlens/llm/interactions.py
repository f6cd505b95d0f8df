"""How quality filters overlap: what each one removes in every order of application.

Documents are flagged once, counted by their combination of failed filters, and
every order is answered from those counts. Whether a text came before is found
with a counting Bloom table: it clears texts that surely occur once, so only
possible repeats are shuffled as texts.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 32768  # counters of one block: the bits of one of Spark's bitmaps
COUNTERS = 8  # counters for each text
MOST_BLOCKS = 1 << 15  # 128 MB of bits; a larger corpus has more possible repeats, and the same result


def _slots(text: Column, blocks: int) -> tuple[Column, Column, Column]:
    """The block of a text, and its two counters in it."""
    code = F.xxhash64(text)
    mixed = F.xxhash64(code, F.lit("slot"))
    return (F.pmod(code, F.lit(blocks)), mixed.bitwiseAND(BLOCK - 1),
            F.shiftrightunsigned(mixed, 15).bitwiseAND(BLOCK - 1))


def _has_bit(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


def flag_possible_repeats(docs: DataFrame) -> DataFrame:
    """Add ``possible``: false where the ``text`` surely occurs in one row only.

    Counters are added up in every task and then over all tasks. What is sent
    back is one bit for each counter above one, in blocks of 4 KB.
    """
    blocks = min(docs.count() * COUNTERS // BLOCK + 1, MOST_BLOCKS)
    block, one, two = _slots(F.col("text"), blocks)
    counters = docs.select(F.explode(F.array(block * BLOCK + one, block * BLOCK + two)).alias("at")).groupBy("at").count()
    shared = (
        counters.where("count > 1")
        .groupBy(F.floor(F.col("at") / BLOCK).alias("_block")).agg(F.bitmap_construct_agg(F.col("at") % BLOCK).alias("_bits"))
    )
    found = docs.withColumn("_block", block).join(F.broadcast(shared), "_block", "left")
    possible = F.coalesce(_has_bit(F.col("_bits"), one) & _has_bit(F.col("_bits"), two), F.lit(False))
    return found.withColumn("possible", possible).drop("_block", "_bits")


def text_flags(text: Column) -> dict[str, Column]:
    """Filters that look at one text: A short, B repetitive, C shouting, D odd symbols. True where it fails."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def flag_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``part`` (its source) and a boolean for each of the filters A to E.

    E fails a document whose text also belongs to a smaller ``doc_id``. Null
    texts and sources are empty. Rows that repeat an id and its text fail or
    pass together. A row without an id neither fails E nor makes others fail.
    Other columns are dropped.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("part"))
    docs = flag_possible_repeats(docs)
    code = F.xxhash64("text").alias("code")
    first = (
        docs.where("possible and doc_id is not null").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", code, F.lit(True).alias("first"))
    )
    flags = docs.select("doc_id", "part", "possible", code, *(fails.alias(name) for name, fails in text_flags(F.col("text")).items()))
    repeat = F.col("possible") & F.col("doc_id").isNotNull() & F.col("first").isNull()
    return flags.join(first, ["doc_id", "code"], "left").select("doc_id", "part", "A", "B", "C", "D", repeat.alias("E"))


def filter_orders(flagged: DataFrame, filters: str, marks: Mapping[str, Column]) -> DataFrame:
    """What every order of ``filters`` keeps and removes, for each ``part`` and step.

    ``filters`` names boolean columns of one letter, true where a row fails; six
    at most, as all orders are listed. ``marks`` are conditions whose rows are
    counted among the removed ones. Returns ``part, filter_order, step``, the
    counts ``kept, removed, redundant, unique_fails``, one for each mark, and
    ``shapley``: the filter's removed rows summed over all orders. An empty
    table gives no rows.
    """
    if len(filters) > 6:
        raise ValueError("six filters at most: every order is listed")
    mask = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    counts = flagged.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("n"), *(F.count_if(condition).alias(name) for name, condition in marks.items()))
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", *marks)).alias("cells"))  # one for each mask at most

    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": 1 << filters.index(name),
         "before": sum(1 << filters.index(earlier) for earlier in order[:i])}
        for order in permutations(filters) for i, name in enumerate(order)]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")
    rows = cells.select("part", "cells", F.inline(listed))

    def total(value: str, condition) -> Column:
        return F.aggregate("cells", F.lit(0).cast("long"), lambda sum_, cell: sum_ + F.when(condition(cell["mask"]), cell[value]).otherwise(0))

    own, before = F.col("own"), F.col("before")
    removed = lambda m: (m.bitwiseAND(own) > 0) & (m.bitwiseAND(before) == 0)
    # A row that fails k filters is removed by each of them in one k-th of the orders.
    orders = factorial(len(filters))
    share = F.aggregate("cells", F.lit(0).cast("long"), lambda sum_, cell: sum_ + F.when(
        cell["mask"].bitwiseAND(own) > 0, orders * cell["n"] / F.bit_count(cell["mask"])).otherwise(0).cast("long"))
    return rows.select(
        "part", "filter_order", "step",
        total("n", lambda m: m.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda m: (m.bitwiseAND(own) > 0) & (m.bitwiseAND(before) > 0)).alias("redundant"),
        total("n", lambda m: m == own).alias("unique_fails"),
        *(total(name, removed).alias(name) for name in marks),
        share.alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_orders`` of the five document filters, with the good and toxic documents that each step loses.

    ``labels`` (doc_id, quality, toxic) may cover some documents; of repeated
    labels any 1 counts.
    """
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flagged = flag_documents(docs).join(labels, "doc_id", "left")
    return filter_orders(flagged, "ABCDE", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
