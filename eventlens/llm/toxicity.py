"""Toxicity as an expected severity grade from cumulative-link ordinal regression.

Grades are 0 (clean), 1 (toxic) and 2 (toxic, with more of the telling words
than half of the toxic documents). All thresholds share one weight for each
word: P(grade <= k) = logistic(threshold_k - sum of the weights of the words and word
beginnings in the text). A penalty on the weights' size leaves only features
that tell, so long clean texts don't gather noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.setup import prepare
from eventlens.llm.textrows import NON_WORD_ASCII, flat, folded_codes, pieces, spans, words

SAMPLE = 8000  # labelled documents that the model is fitted on, at most
MIN_DOCUMENTS = 8  # of the sample, that must hold a word
PENALTY = 3e-4
RATIO = 2  # features with less than this contrast between the classes are left out
LIMIT = 0.4  # probability from which a text counts as toxic
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes of a longer word that count as features too: inflected and compound words


@dataclass
class SeverityModel:
    """Word hashes in ascending order, their weights, and the ordered thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - sums[:, None], -60, 60)))


def fit_severity(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, turns: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for a 0/1 matrix given by its (row, column) places.

    Accelerated proximal gradient steps on the mean negative log-likelihood
    plus PENALTY times the sum of the absolute weights.
    """
    n, m, top = len(grades), int(columns.max(initial=-1)) + 1, int(grades.max())
    dot = lambda w: np.bincount(rows, w[columns], n)
    back = lambda r: np.bincount(columns, r[rows], m)
    direction = np.ones(m)
    for _ in range(15):  # largest eigenvalue, for the step size
        direction = back(dot(direction))
        scale = np.linalg.norm(direction) or 1.0
        direction /= scale
    step = 2 * n / (scale + n)
    weights = ahead = np.zeros(m)
    share = np.array([(grades <= k).mean() for k in range(top)]).clip(0.01, 0.99)
    thresholds = np.log(share / (1 - share))
    pace = 1.0
    for _ in range(turns):
        edges = np.concatenate([[-60.0], thresholds, [60.0]])
        sums = dot(ahead)
        above = 1 / (1 + np.exp(-np.clip(edges[grades + 1] - sums, -60, 60)))
        below = 1 / (1 + np.exp(-np.clip(edges[grades] - sums, -60, 60)))
        inside = np.maximum(above - below, 1e-12)
        moved = ahead - step * back(1 - above - below) / n
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        slope = np.array([
            (-(above * (1 - above) / inside)[grades == k].sum() + (below * (1 - below) / inside)[grades == k + 1].sum()) / n
            for k in range(top)])
        thresholds = np.maximum.accumulate(thresholds - slope + np.arange(top) * 1e-3)
        after = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / after * (new - weights)
        weights, pace = new, after
    return weights, thresholds


def _features(text: pa.Array):
    """(row, feature hash) arrays: the words of each text, then their beginnings of each length."""
    data, offsets = flat(text)
    hashes, starts, ends, first = words(data, offsets, NON_WORD_ASCII)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    yield owner, hashes
    for size in BEGINNINGS:
        longer = ends - starts > size
        yield owner[longer], spans(data, starts[longer], starts[longer] + size, folded_codes())


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


def _word_sets(batches):
    for batch in pieces(batches, "text"):
        owner, hashes = _distinct(*map(np.concatenate, zip(*_features(batch.column("text")))))
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.ListArray.from_arrays(cuts, pa.array(hashes.view(np.int64)))], ["toxic", "words"])


def _places(vocabulary: np.ndarray):
    """The numbers of those features of each text that are in the vocabulary."""
    def find(batches):
        for batch in batches:
            lists = batch.column("words")
            hashes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            at = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
            hit = vocabulary[at] == hashes
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            cuts = np.concatenate([[0], np.cumsum(hit)])[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(cuts, pa.array(at[hit].astype(np.int32)))], ["toxic", "places"])
    return find


def train_severity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", sample: int = SAMPLE) -> SeverityModel:
    """Fit the model on at most ``sample`` labelled documents, picked by a hash of the id.

    Rows without an id, label or text are left out. Without toxic or without
    clean examples every text gets severity 0.
    """
    prepare(docs.sparkSession)
    empty = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([60.0, 61.0]))
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    known = labels.where("id is not null and toxic in (0, 1)").distinct()
    picked = known.orderBy(F.xxhash64("id"), "id", "toxic").limit(sample)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    rows = (
        texts.join(F.broadcast(picked), "id").select("toxic", "text")  # at most ``sample`` ids
        .mapInArrow(_word_sets, "toxic int, words array<long>").checkpoint()
    )
    sizes = dict(rows.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return empty
    among = lambda value: F.count_if(F.col("toxic") == value) / sizes[value]
    vocabulary = np.sort(
        rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), among(0).alias("clean"), among(1).alias("toxic"))
        .where((F.col("n") >= MIN_DOCUMENTS) & (F.greatest("clean", "toxic") > RATIO * F.least("clean", "toxic")))
        .select("word").toArrow()["word"].to_numpy().view(np.uint64))
    if not len(vocabulary):
        return empty
    found = rows.mapInArrow(_places(vocabulary), "toxic int, places array<int>").toArrow()
    toxic = found["toxic"].to_numpy().astype(np.int64)
    places = found["places"].combine_chunks()
    column = places.flatten().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(toxic)), places.value_lengths().to_numpy(zero_copy_only=False))
    weights, _ = fit_severity(owner, column, toxic)
    telling = np.bincount(owner, weights[column] > 0.1, len(toxic))
    usual = np.median(telling[toxic == 1])
    grades = toxic + ((toxic == 1) & (telling > usual))
    weights, thresholds = fit_severity(owner, column, grades)
    kept = weights != 0
    return SeverityModel(vocabulary[kept], weights[kept], thresholds)


def _scorer(model: SeverityModel):
    size = len(model.words)

    def score(batches):
        for batch in pieces(batches, "\ttext"):
            found = [np.zeros(0, int)]
            for owner, hashes in _features(batch.column("\ttext")) if size else ():
                at = np.searchsorted(model.words, hashes).clip(max=size - 1)
                hit = model.words[at] == hashes
                found.append(owner[hit] * size + at[hit])
            seen = np.unique(np.concatenate(found))  # a feature counts once in a text
            sums = np.bincount(seen // max(size, 1), model.weights[seen % max(size, 1)], batch.num_rows)
            over = model.probabilities(sums)
            rest = [c for c in batch.schema.names if c != "\ttext"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(over.sum(axis=1)), pa.array(over[:, 0]), pa.array(over[:, 0] >= LIMIT)],
                [*rest, "severity", "toxic_probability", "toxic"])
    return score


def score_severity(docs: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade), ``toxic_probability`` and ``toxic`` (probability of LIMIT or more).

    Every row of ``docs`` stays with its columns; columns of the three new
    names are replaced. Null and empty texts score like a text without
    telling words.
    """
    prepare(docs.sparkSession)
    docs = docs.drop("severity", "toxic_probability", "toxic")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.withColumn("\ttext", F.col(text_column)).mapInArrow(_scorer(model), f"{schema}, severity double, toxic_probability double, toxic boolean")
