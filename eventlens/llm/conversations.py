"""Repair of damaged conversations: the cheapest edits that give a proper order of roles.

A conversation is a lattice: a node is a turn and the role that came last in the
repaired conversation; arcs keep, rename, delete or insert a turn at whole costs.
An auction finds the node prices. A path grows along arcs whose price difference
equals their cost; where none does, the node's price rises and the path shrinks.
At the final prices all cheapest repairs run over such tight arcs, and the one
of the least letters is followed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.llm.setup import prepare

KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3  # costs; CUT_OFF is added where a truncated turn stays
SPACE = " \t\n\v\f\r"
NAMES = {"u": "user", "a": "assistant"}

# The role that came last in the repaired conversation, and where each next role
# leads: an optional system turn, then pairs of user and assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
MAY_END = START, ASSISTANT

BLANK, REPEATED, TRUNCATED, SOUND = range(4)


@lru_cache(maxsize=1024)
def _arcs(turn: tuple[str, int] | None, last: int) -> tuple[tuple[str, int, int, int], ...]:
    """(letter, cost, turns passed, last role after it) for the arcs of a node.

    ``turn`` is the (role initial, fault) of the turn ahead, None after the last one.
    """
    wanted, after = next((role, to) for role, to in NEXT[last].items() if role != "s")
    arcs = [("I", INSERT, 0, after)]
    if turn is None:
        return tuple(arcs)
    initial, fault = turn
    arcs.append(("D", DELETE, 1, last))
    if fault in (TRUNCATED, SOUND):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if initial in NEXT[last]:
            arcs.append(("K", KEEP + extra, 1, NEXT[last][initial]))
        if initial != wanted:
            arcs.append(("R", RENAME + extra, 1, after))
    return tuple(arcs)


@lru_cache(maxsize=4096)
def _prices(turn: tuple[str, int] | None, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """Auction the four nodes before ``turn``, given the final prices ``ahead`` of the nodes after it.

    Each node in turn sends out a path, which has arrived when it reaches a
    final price or the end of the conversation. Prices never exceed the cost of
    the cheapest way to the end, and equal it along a path that has arrived.
    """
    prices, final = [0] * 4, [False] * 4
    for origin in range(4):
        path = [origin]
        while not final[origin]:
            node = path[-1]
            offers = [
                (cost + (ahead[after] if passed else prices[after]), None if passed or final[after] else after)
                for _, cost, passed, after in _arcs(turn, node)]
            if turn is None and node in MAY_END:
                offers.append((0, None))
            best, to = min(offers, key=lambda offer: offer[0])
            if prices[node] < best:  # no arc is tight: raise the price and draw the path back
                prices[node] = best
                if node != origin:
                    path.pop()
            elif to is None:
                for settled in path:
                    final[settled] = True
            else:
                path.append(to)
    return tuple(prices)


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """(cost, letters) of the cheapest repair; ``turns`` are (role initial, fault).

    The letters are those of Keep, Rename, Delete and Insert in order. Of equally
    cheap repairs the one of the least letters wins.
    """
    prices = [(0, _prices(None, (0,) * 4))]  # from the last turn to the first: (amount in common, rest)
    for turn in reversed(turns):
        common, rest = prices[-1]
        rest = _prices(turn, rest)
        low = min(rest)
        prices.append((common + low, tuple(price - low for price in rest)))
    prices.reverse()

    def price(at: int, last: int) -> int:
        return prices[at][0] + prices[at][1][last]

    letters, at, last = [], 0, START
    while at < len(turns) or last not in MAY_END:
        letter, _, passed, after = min(
            arc for arc in _arcs(turns[at] if at < len(turns) else None, last)
            if price(at, last) == arc[1] + price(at + arc[2], arc[3]))
        letters.append(letter)
        at, last = at + passed, after
    return price(0, START), "".join(letters)


def find_faults(rows: Iterable[tuple]) -> tuple[dict[str, int], list[tuple[str, int]]]:
    """Counts over a conversation's ordered (turn, role, text), and its (role initial, fault) list."""
    seen, turns, numbers = set(), [], []
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    for turn, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        known = len(seen)
        seen.add(hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest())
        if not end:
            fault = BLANK
        elif len(seen) == known:
            fault = REPEATED
        else:
            fault = SOUND if end in ".!?" else TRUNCATED
        if fault != SOUND:
            counts[("blank", "duplicate", "truncated")[fault]] += 1
        if turns:
            counts["illegal"] += turns[-1][0] + role[:1] not in ("su", "ua", "au")
        turns.append((role[:1], fault))
        if turn is not None:
            numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
    if numbers:
        counts["gaps"] = numbers[1] - numbers[0] + 1 - numbers[2]
    return counts, turns


def apply_edits(rows: Iterable[tuple], letters: str) -> Iterator[tuple[str, str, str]]:
    """The repaired conversation as (letter, role, text), turn by turn."""
    rows, last = iter(rows), START
    for letter in letters:
        _, role, text = (None, "", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter != "K":
            role = next(NAMES[name] for name in NEXT[last] if name != "s")
        last = NEXT[last][role[0]]
        yield letter, role, text


def _solved(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, counts, cost, letters, repaired turns) of each conversation in rows sorted for it."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in groupby(rows, key=itemgetter(0)):
        passes = groupby(own, key=itemgetter(1))
        counts, turns = find_faults(row[2:] for row in next(passes)[1])
        cost, letters = cheapest_edits(turns)
        yield conv_id, counts, cost, letters, apply_edits((row[2:] for row in next(passes)[1]), letters)


def _twice(rows: DataFrame) -> DataFrame:
    """Every conversation's rows in order, and then once more: the first pass finds the edits, the second applies them.

    So a task holds some bytes for each turn of one conversation, never its texts.
    """
    prepare(rows.sparkSession)
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    return (
        rows.select("conv_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("pass"), F.col("turn").cast("long"), text("role"), text("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "pass", "turn", "role", "text")
    )


def _run(rows: DataFrame, solve, columns: str) -> DataFrame:
    """One row for each dict that ``solve`` makes of the sorted rows: ``conv_id`` and ``columns``."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for some in batched(solve(batches), 500):
            yield pa.RecordBatch.from_pylist(list(some), arrow)

    return _twice(rows).mapInArrow(run, schema)


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, _, _, _, repaired in _solved(batches):
        for position, (edit, role, text) in enumerate(repaired):
            yield {"conv_id": conv_id, "position": position, "edit": edit, "role": role, "text": text}


def _reported(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, counts, cost, letters, repaired in _solved(batches):
        digest, between = hashlib.sha256(), ""
        for _, role, text in repaired:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield {"conv_id": conv_id, **counts, "cost": cost, "audit": letters, "repaired_sha256": digest.hexdigest()}


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired turns of every conversation: ``conv_id, position, edit, role, text``.

    ``rows`` has ``conv_id, turn, role, text``; other columns are dropped. Turns
    are taken in order of ``turn`` (null first), then role and text. Null roles
    and texts are empty. A repaired conversation may begin with a system turn and
    then alternates between user and assistant; one that is not worth repairing
    has no rows. ``edit`` is K, R (renamed role) or I (inserted, without text).
    """
    return _run(rows, _repaired, "position long, edit string, role string, text string")


def conversation_report(rows: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, one row each; see ``repair_conversations``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the first fault of each row, and ``illegal`` neighbours whose
    roles can't follow each other. ``audit`` has the letter of every edit (D for a
    deleted turn) and ``repaired_sha256`` the digest of the repaired ``role:text``
    lines.
    """
    return _run(rows, _reported, (
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"))
