"""Document likelihood under a subword vocabulary, summed over all segmentations.

A text is a sequence of pieces closed by an end mark. A piece of an existing
vocabulary may start a word (it then begins with a space) or go on with one,
so words are independent and each distinct word is scored once: a forward
pass over its bytes adds up, in log space, every way to cut it into pieces.
Every single byte is a piece too, so no word is impossible. The pieces'
weights start from their order in the vocabulary file and are fitted to all
distinct training words by expectation maximisation.

A word seen in training is also one arc of its own. Its weight depends on the
group of texts (languages, mostly) that a text belongs to; groups are fitted to
all training texts, and words are counted in all. In each group the share of
words seen once is left to the pieces. Along a text the weights move towards
the words it has used so far, as under a Dirichlet prior. A text's probability
is the sum over all groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.setup import prepare
from eventlens.llm.textrows import _powers, byte_codes, flat, pieces, spans, spread, words

TURNS = 13  # of expectation maximisation, each over all training words
HEAD = 1 << 19  # most frequent words, at most, whose scores every task holds; the others are joined
PRIOR = 0.1  # pseudo-count of each piece
TRUST = 3000.0  # words of a text that the corpus as a whole counts for
GROUPS = 8  # groups of texts
GROUP_START = 2000  # training texts that give the first guess of the groups, at most
GROUP_TURNS = 10  # of fitting the groups, at most, each over all training texts
CELLS = 1024  # hashed words by which texts are compared
ELSEWHERE = 0.2  # share of the words new to a group that other groups have; the pieces make up the others
IN_GROUP = [f"group{k}" for k in range(GROUPS)]
SUMS = f"id long, key long, n_tokens long, n_known long, base double, {', '.join(f'{g} double' for g in IN_GROUP)}, rare array<struct<word:long,before:int>>"


@dataclass
class Pieces:
    """Piece hashes in ascending order, their natural-log weights, and the longest piece's bytes."""

    hashes: np.ndarray
    logs: np.ndarray
    longest: int

    @staticmethod
    def load(model_path: str) -> Pieces:
        """The pieces of a SentencePiece file, A-Z lower-cased, and all single bytes."""
        file = sentencepiece.SentencePieceProcessor(model_file=model_path)
        texts = {bytes([i]): file.get_piece_size() for i in range(256)}
        for i in range(file.get_piece_size() - 1, -1, -1):
            text = file.id_to_piece(i).encode().lower().replace("▁".encode(), b" ")
            if text and b" " not in text[1:] and not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i)):
                texts[text] = i
        column = pa.array(list(texts), pa.binary())
        data, offsets = flat(column)
        hashes = spans(data, offsets[:-1], offsets[1:], byte_codes())
        order = np.argsort(hashes)
        weights = 1 / (np.array(list(texts.values()))[order] + 100.0)
        return Pieces(hashes[order], np.log(weights / weights.sum()), max(map(len, texts)))

    def arcs(self, letters: np.ndarray):
        """(start, end, rows, pieces) for each pair of places in equally long words, by ascending end."""
        up, down = _powers()
        n, size = letters.shape
        sums = np.zeros((size + 1, n), np.uint64)
        np.cumsum(byte_codes()[letters.T] * up[np.arange(size) % len(up), None], axis=0, out=sums[1:])
        begun = np.zeros(1 << 19, bool)  # first bits of the pieces' hashes: few other strings get past them
        begun[self.hashes >> np.uint64(45)] = True
        found = []
        for length in range(1, min(self.longest, size) + 1):
            hashes = spread((sums[length:] - sums[:-length]) * down[np.arange(size - length + 1) % len(down), None])
            start, rows = np.nonzero(begun[hashes >> np.uint64(45)])
            hashes = hashes[start, rows]
            at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
            hit = self.hashes[at] == hashes
            start, rows, at = start[hit], rows[hit], at[hit]
            cuts = np.searchsorted(start, np.arange(size - length + 2)).tolist()
            found += [(i + length, i, rows[low:high], at[low:high]) for i, (low, high) in enumerate(zip(cuts, cuts[1:])) if high > low]
        for end, start, rows, at in sorted(found, key=lambda arc: arc[:2]):
            yield start, end, rows, at

    def score(self, shape: tuple[int, int], arcs, counts: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word, from the number and length of the words and their arcs.

        ``counts`` gathers the expected uses of pieces; the arcs are a list then.
        """
        n, size = shape
        lift = -self.logs.min() / 2  # for each byte, so that sums of plain probabilities stay within a float's range
        if size * lift > 600:
            return self._score_long(shape, arcs, counts)
        weights, lifts = np.exp(self.logs), np.exp(lift * np.arange(size + 1))
        forward = np.zeros((size + 1, n))
        forward[0] = 1
        for start, end, rows, at in arcs:
            forward[end][rows] += forward[start][rows] * (weights[at] * lifts[end - start])
        if counts is not None:
            backward = np.zeros((size + 1, n))
            backward[size] = 1
            whole, uses = 1 / forward[size], []
            arcs = sorted(arcs, key=lambda arc: -arc[1])
            for start, end, rows, at in arcs:
                through = backward[end][rows] * (weights[at] * lifts[end - start])
                backward[start][rows] += through
                uses.append(forward[start][rows] * through * whole[rows])
            counts += np.bincount(np.concatenate([arc[3] for arc in arcs]), np.concatenate(uses), len(counts))
        return np.log(forward[size]) - lift * size

    def _score_long(self, shape: tuple[int, int], arcs, counts: np.ndarray | None) -> np.ndarray:
        """``score`` in log space, for words whose probability may be too small for a float."""
        n, size = shape
        forward = np.full((size + 1, n), -np.inf)
        forward[0] = 0
        for start, end, rows, at in arcs:
            forward[end, rows] = np.logaddexp(forward[end, rows], forward[start, rows] + self.logs[at])
        if counts is not None:
            backward = np.full((size + 1, n), -np.inf)
            backward[size] = 0
            for start, end, rows, at in sorted(arcs, key=lambda arc: -arc[1]):
                through = backward[end, rows] + self.logs[at]
                backward[start, rows] = np.logaddexp(backward[start, rows], through)
                counts += np.bincount(at, np.exp(forward[start, rows] + through - forward[size, rows]), len(counts))
        return forward[size]


def _by_length(column: pa.Array, most: int = 1 << 18):
    """(row numbers, byte matrix with a leading space) for groups of equally long words."""
    data, offsets = flat(column)
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[group[0]]) if len(group) else 0
        step = max(most // (size + 1), 1)
        for low in range(0, len(group), step):
            rows = group[low:low + step]
            letters = np.full((len(rows), size + 1), 32, np.uint8)
            letters[:, 1:] = data[offsets[rows][:, None] + np.arange(size)]
            yield rows, letters


def _shares(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed words, a row for each text."""
    rows = len(first) - 1
    owner = np.repeat(np.arange(rows), np.diff(first))
    cells = owner * CELLS + (hashes & np.uint64(CELLS - 1)).astype(np.int64)
    counts = np.sqrt(np.bincount(cells, minlength=rows * CELLS).reshape(rows, CELLS))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


def _share_rows(batches):
    for batch in pieces(batches, "text"):
        hashes, _, _, first = words(*flat(batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in _shares(hashes, first).astype(np.float32)], pa.binary())], ["shares"])


def _centres(rows: np.ndarray, starts: int = 10, turns: int = 15) -> np.ndarray:
    """Middles of groups of like rows: the best of several seeded starts."""
    best, centres = -1.0, np.zeros((GROUPS, CELLS))
    chance = np.random.default_rng(0)
    for _ in range(starts if len(rows) else 0):
        middles = rows[chance.choice(len(rows), GROUPS, replace=len(rows) < GROUPS)]
        for _ in range(turns):
            near = (rows @ middles.T).argmax(axis=1)
            middles = np.stack([rows[near == k].sum(axis=0) for k in range(GROUPS)])
            middles /= np.maximum(np.linalg.norm(middles, axis=1, keepdims=True), 1e-9)
        fit = (rows @ middles.T).max(axis=1).sum()
        if fit > best:
            best, centres = fit, middles
    return centres


def _first_groups(docs: DataFrame) -> np.ndarray:
    """A first guess of the group middles, from the texts whose ids have the smallest hashes."""
    docs = docs.where("id is not null and text is not null").withColumn("turn", F.xxhash64("id"))
    last = docs.select("turn").orderBy("turn").limit(GROUP_START).agg(F.max("turn")).first()[0]
    some = docs.where(F.col("turn") <= F.lit(last)).limit(GROUP_START).select("text").mapInArrow(_share_rows, "shares binary").toArrow()
    return _centres(np.frombuffer(b"".join(some["shares"].to_pylist()), np.float32).reshape(-1, CELLS))


def _cell_rows(batches):
    """The hashed words of each slice of texts, two bytes a word, and where each text begins."""
    for batch in pieces(batches, "text"):
        hashes, _, _, first = words(*flat(batch.column("text")))
        cells = (hashes & np.uint64(CELLS - 1)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (cells, first.astype(np.int64))], ["cells", "first"])


def _group_sums(middles: np.ndarray):
    """Summed shares of the texts nearest to each middle; the last place of a group has their likeness to it."""
    def add(batches):
        sums = np.zeros((GROUPS, CELLS + 1))
        for batch in batches:
            for cells, first in zip(*(column.to_pylist() for column in batch.columns)):
                shares = _shares(np.frombuffer(cells, np.uint16).astype(np.uint64), np.frombuffer(first, np.int64))
                like = shares @ middles.T
                near = np.eye(GROUPS)[like.argmax(axis=1)].T
                sums[:, :-1] += near @ shares
                sums[:, -1] += near @ like.max(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "n"])
    return add


def _find_groups(docs: DataFrame) -> np.ndarray:
    """Group middles fitted to all training texts, until these hardly get more like them."""
    docs = docs.where("not held_out")
    middles, best = _first_groups(docs), 0.0
    texts = docs.select("text").mapInArrow(_cell_rows, "cells binary, first binary").checkpoint()
    for _ in range(GROUP_TURNS):
        found = texts.mapInArrow(_group_sums(middles), "place long, n double").groupBy("place").agg(F.sum("n")).toArrow()
        sums = np.zeros(GROUPS * (CELLS + 1))
        sums[found[0].to_numpy()] = found[1].to_numpy()
        sums = sums.reshape(GROUPS, -1)
        fit = sums[:, -1].sum()
        if fit <= best * 1.0001:
            break
        best = fit
        middles = sums[:, :-1] / np.maximum(np.linalg.norm(sums[:, :-1], axis=1, keepdims=True), 1e-9)
        middles = middles.round(9)  # tasks may add up in another order next time
    return middles


def _word_counts(centres: np.ndarray):
    """Each distinct word of a slice, with its training count in every group."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32

    def count(batches):
        for batch in pieces(batches, "text"):
            data, offsets = flat(batch.column("text"))
            hashes, starts, ends, first = words(data, offsets)
            learned = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(first))
            group = np.repeat((_shares(hashes, first) @ centres.T).argmax(axis=1), np.diff(first))
            _, at, number = np.unique(hashes, return_index=True, return_inverse=True)
            text = lower[data].tobytes()
            found = [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            counts = np.bincount(number * GROUPS + group, learned, len(at) * GROUPS).astype(np.int64).reshape(-1, GROUPS)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *(pa.array(n) for n in counts.T.copy())], ["word", *IN_GROUP])
    return count


def _gathered(batches, rows: int = 1 << 15, size: int = 1 << 22):
    """Join small batches: many words of one length are scored in one go."""
    held, n, total = [], 0, 0
    for batch in batches:
        held.append(batch)
        n, total = n + batch.num_rows, total + batch.nbytes
        if n >= rows or n and total >= size:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, n, total = [], 0, 0
    if n:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _listed_arcs(model: Pieces):
    """The arcs of equally long words, a row for each group: they stay the same while weights are fitted."""
    def find(batches):
        for batch in _gathered(batches):
            for _, letters in _by_length(batch.column("word")):
                start, end, rows, at = zip(*model.arcs(letters))
                places = np.array([start, end, [len(x) for x in rows]], np.int64)
                rows = np.concatenate(rows).astype(np.min_scalar_type(len(letters)))
                at = np.concatenate(at).astype(np.min_scalar_type(len(model.hashes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (*letters.shape, places.tobytes(), rows.tobytes(), at.tobytes())], ["words", "size", "places", "rows", "pieces"])
    return find


def _expected(model: Pieces):
    """Expected uses of each piece under the present weights."""
    def count(batches):
        counts = np.zeros(len(model.hashes))
        for batch in batches:
            for n, size, places, rows, at in zip(*(column.to_pylist() for column in batch.columns)):
                start, end, sizes = np.frombuffer(places, np.int64).reshape(3, -1)
                cuts = np.cumsum(sizes)[:-1]
                rows = np.split(np.frombuffer(rows, np.min_scalar_type(n)), cuts)
                at = np.split(np.frombuffer(at, np.min_scalar_type(len(counts))), cuts)
                model.score((n, size), list(zip(start.tolist(), end.tolist(), rows, at)), counts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])
    return count


def _scored(model: Pieces, inside: float, sizes: np.ndarray, unseen: np.ndarray):
    """Word hashes, training counts, and log10 probabilities in each group, over both kinds of arcs.

    ``inside`` is the share of tokens that are words, ``sizes`` and ``unseen``
    each group's words and its share of new ones.
    """
    def score(batches):
        for batch in _gathered(batches):
            logs = np.zeros(batch.num_rows)
            for rows, letters in _by_length(batch.column("word")):
                logs[rows] = model.score(letters.shape, model.arcs(letters))
            data, offsets = flat(batch.column("word"))
            hashes = spans(data, offsets[:-1], offsets[1:], byte_codes())
            out = []
            with np.errstate(divide="ignore"):
                new = np.logaddexp(np.log(ELSEWHERE * batch.column("n").to_numpy() / max(sizes.sum(), 1)), np.log(1 - ELSEWHERE) + logs)
                for name, size, share in zip(IN_GROUP, sizes, unseen):
                    own = np.log(batch.column(name).to_numpy() / max(size, 1) * (1 - share))
                    out.append(pa.array(((np.logaddexp(own, new + np.log(share)) + np.log(inside)) / np.log(10)).astype(np.float32)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("n"), *out], ["word", "n", *IN_GROUP])
    return score


def _summed(head: np.ndarray, counts: np.ndarray, scores: list[np.ndarray], total: float, trust: float):
    """Sums over the frequent words of each text, and its other words."""
    base = np.log10((counts + 0.5) / total)
    fixed = float(np.log10(trust))

    def add(batches):
        for batch in pieces(batches, "text"):
            hashes, _, _, first = words(*flat(batch.column("text")))
            n = batch.num_rows
            owner = np.repeat(np.arange(n), np.diff(first))
            order = np.argsort(hashes, kind="stable")  # equal words stay in text order, so those of one text are neighbours
            ordered, owners = hashes[order], owner[order]
            new = np.ones(len(order), bool)
            new[1:] = ordered[1:] != ordered[:-1]
            begins = np.flatnonzero(new)
            distinct = ordered[begins]
            place = np.searchsorted(head, distinct).clip(max=max(len(head) - 1, 0))
            found = head[place] == distinct if len(head) else np.zeros(len(distinct), bool)
            at = np.empty(len(order), np.int64)  # the word's place among the frequent ones
            at[order] = np.repeat(np.where(found, place, -1), np.diff(np.append(begins, len(order))))
            hit = at >= 0
            known = at[hit]
            new[1:] |= owners[1:] != owners[:-1]
            begins = np.flatnonzero(new)
            before = np.empty(len(order), np.int64)  # earlier uses of the word in its text
            before[order] = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
            sizes = np.diff(first)
            past = np.cumsum(np.log10(np.arange(sizes.max() + 1) + trust))[sizes]
            owners, again = owner[hit], before[hit]
            repeats = np.flatnonzero(again)
            again = again[repeats]
            sums = []
            for logs in scores:
                adapted = logs[known].astype(float)
                used = np.log10(again + trust * 10 ** adapted[repeats])
                adapted += fixed
                adapted[repeats] = used
                sums.append(pa.array(np.bincount(owners, adapted, n) - past))
            cells = pa.StructArray.from_arrays([pa.array(hashes[~hit].view(np.int64)), pa.array(before[~hit].astype(np.int32))], ["word", "before"])
            cuts = np.searchsorted(owner[~hit], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("key"), pa.array(np.diff(first) + 1),
                pa.array(np.bincount(owners, counts[known] > 0, n).astype(np.int64)),
                pa.array(np.bincount(owners, base[known], n)), *sums,
                pa.ListArray.from_arrays(cuts, cells)], ["id", "key", "n_tokens", "n_known", "base", *IN_GROUP, "rare"])
    return add


def text_likelihood(docs: DataFrame, held_out: Column, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                    trust: float = TRUST) -> DataFrame:
    """Score every text under a model learned from the rows where ``held_out`` is not true.

    ``model_path`` names a SentencePiece vocabulary that the driver can read.
    Words are runs of non-whitespace, A-Z lower-cased. For every row of
    ``docs``: the id, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed word counts alone) and ``score``, both log10 probabilities.

    Null and empty texts are an end mark alone. Repeated rows count each
    time. Without training rows the weights are those of the vocabulary file.
    """
    spark = docs.sparkSession
    prepare(spark)
    held_out = F.coalesce(held_out, F.lit(False))
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text_column).alias("key"), held_out.alias("held_out"), F.col(text_column).alias("text"))
    ends = docs.where("not held_out").count()
    counted = docs.mapInArrow(_word_counts(_find_groups(docs)), f"word binary, {', '.join(f'{g} long' for g in IN_GROUP)}")
    vocabulary = counted.groupBy("word").agg(*(F.sum(g).alias(g) for g in IN_GROUP)).withColumn("n", F.expr(" + ".join(IN_GROUP))).checkpoint()
    known, *by_group = vocabulary.agg(
        F.count_if(F.col("n") > 0), *(F.coalesce(F.sum(g), F.lit(0)) for g in IN_GROUP), *(F.count_if(F.col(g) == 1) for g in IN_GROUP)).first()
    sizes, once = np.array(by_group[:GROUPS], float), np.array(by_group[GROUPS:], float)
    tokens = int(sizes.sum())
    total = tokens + ends
    unseen = np.where(sizes > 0, (once + 1) / (sizes + 2), 1.0)
    model = Pieces.load(model_path)
    learned = vocabulary.where("n > 0").select("word")
    if known:
        arcs = learned.mapInArrow(_listed_arcs(model), "words long, size long, places binary, rows binary, pieces binary").checkpoint()
        for _ in range(TURNS):
            used = arcs.mapInArrow(_expected(model), "piece long, n double").groupBy("piece").agg(F.sum("n")).toArrow()
            counts = np.full(len(model.hashes), PRIOR)
            counts[used[0].to_numpy()] += used[1].to_numpy()
            model.logs = np.log(counts / counts.sum())  # a word ends where the next piece starts another

    scored = vocabulary.mapInArrow(
        _scored(model, (tokens + 1) / (total + 2), sizes, unseen), f"word long, n long, {', '.join(f'{g} float' for g in IN_GROUP)}").checkpoint()
    steps = scored.groupBy("n").count().where("n > 0").orderBy(F.desc("n"))
    least, room = None, HEAD
    for n, some in steps.toLocalIterator():
        room -= some
        if room < 0:
            break
        least = n
    head = scored.where(F.col("n") >= F.lit(least)).toArrow()
    order = np.argsort(head["word"].to_numpy().view(np.uint64))
    columns = [head[name].to_numpy()[order] for name in ("word", "n", *IN_GROUP)]
    size = total + 0.5 * (known + (ends > 0) + 1)
    end_log = float(np.log10(trust * (ends + 0.5) / (total + 1)))
    read = docs.mapInArrow(_summed(columns[0].view(np.uint64), columns[1], columns[2:], size, trust), SUMS).checkpoint()
    rare = (
        read.dropDuplicates(["id", "key"]).select("id", "key", F.explode("rare").alias("r")).select("id", "key", "r.*")
        .join(scored, "word").groupBy("id", "key").agg(
            F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10((F.col("n") + 0.5) / size)).alias("more_base"),
            *(F.sum(F.when(F.col("before") > 0, F.log10(F.col("before") + trust * F.pow(F.lit(10.0), g))).otherwise(float(np.log10(trust)) + F.col(g))).alias(f"more_{g}")
              for g in IN_GROUP))
    )
    none = lambda name: F.coalesce(name, F.lit(0))
    flags = read.alias("d").join(rare.alias("r"), F.col("d.id").eqNullSafe(F.col("r.id")) & (F.col("d.key") == F.col("r.key")), "left")
    shares = np.log10((sizes + 1) / (sizes.sum() + GROUPS))
    logs = [F.col(f"d.{g}") + none(f"more_{g}") + float(share) for g, share in zip(IN_GROUP, shares)]
    flags = flags.withColumn("logs", F.array(*logs)).withColumn("most", F.array_max("logs"))
    over_groups = F.aggregate("logs", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - F.col("most")))
    return flags.select(
        F.col("d.id").alias(id_column), "n_tokens", (F.col("n_known") + none("more_known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + none("more_base") + float(np.log10((ends + 0.5) / size))).alias("base_score"),
        (F.col("most") + F.log10(over_groups) + end_log).alias("score"))
