"""Language identification in two steps: the family first, then the language within it.

Each step asks linear support vector machines that tell two groups apart.
Inputs are the shares of hashed letter pairs and triples of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.setup import prepare
from eventlens.llm.textrows import flat, pieces

# Families of language codes; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
}
SAMPLE = 400  # documents of each language that the machines are fitted on, at most
CELLS = 4096
UNKNOWN = "und"


def family(code: str) -> str:
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), code)


def letter_shares(column: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed letter pairs and triples, a row for each text."""
    data, offsets = flat(column)
    fold = np.arange(256, dtype=np.int64)
    fold[65:91] += 32
    fold[:65], fold[91:97], fold[123:128] = 32, 32, 32
    letters = fold[data]
    rows = len(offsets) - 1
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    counts = np.zeros(rows * CELLS)
    for size in (2, 3):
        n = max(len(letters) - size + 1, 0)
        cell = np.zeros(n, np.int64)
        for i in range(size):
            cell = cell * 263 + letters[i:i + n]
        cell = (cell * 0x9E3779B1 >> 15) & (CELLS - 1)
        inside = owner[:n] == owner[size - 1:]
        counts += np.bincount(owner[:n][inside] * CELLS + cell[inside], minlength=rows * CELLS)
    counts = np.sqrt(counts.reshape(rows, CELLS))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, sides: np.ndarray, turns: int = 120, cost: float = 10.0) -> np.ndarray:
    """Weights and offset of a linear machine with squared hinge loss; sides are -1 or 1."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    share = np.where(sides > 0, 0.5 / max((sides > 0).sum(), 1), 0.5 / max((sides < 0).sum(), 1)) * cost
    step = 1 / (1e-2 + 2 * 2 * share.sum())  # rows have length sqrt(2)
    weights = ahead = np.zeros(rows.shape[1])
    for turn in range(turns):
        short = np.maximum(1 - sides * (rows @ ahead), 0)
        new = ahead - step * (1e-2 * ahead - 2 * rows.T @ (share * sides * short))
        weights, ahead = new, new + turn / (turn + 3) * (new - weights)
    return weights


@dataclass
class LanguageModel:
    """Machines between groups: a positive margin speaks for the first of a pair."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]

    def _choose(self, rows: np.ndarray, groups: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of the winning group, confidence) by one-versus-one votes."""
        votes = np.zeros((len(rows), len(groups)))
        least = np.ones((len(rows), len(groups)))
        for (i, a), (j, b) in combinations(enumerate(groups), 2):
            weights = self.machines[a, b]
            sure = 1 / (1 + np.exp(-4 * np.clip(rows @ weights[:-1] + weights[-1], -9, 9)))
            votes[:, i] += sure
            votes[:, j] += 1 - sure
            least[:, i] = np.minimum(least[:, i], sure)
            least[:, j] = np.minimum(least[:, j], 1 - sure)
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(rows)), best]

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        names = sorted(self.families)
        chosen, sure = self._choose(rows, names)
        out = np.empty(len(rows), object)
        for number, name in enumerate(names):
            at = np.flatnonzero(chosen == number)
            languages = self.families[name]
            inner, more = self._choose(rows[at], languages)
            out[at] = np.array(languages, object)[inner]
            sure[at] *= more
        return out.tolist(), sure


def _share_rows(batches):
    for batch in pieces(batches, "text"):
        shares = letter_shares(batch.column("text")).astype(np.float32)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([x.tobytes() for x in shares], pa.binary())], ["lang", "shares"])


def pick_each(rows: DataFrame, group: str, count: int) -> DataFrame:
    """``count`` distinct rows of each group, or all it has: those whose ``id`` has the lowest hash.

    Only rows with hashes low enough for their group's size are ranked, about
    twice as many as wanted. So a group with most of the rows is no more work
    for one task than any other. Groups must be few, like languages.
    """
    shares = rows.groupBy(group).agg(((2 * count + 50) / F.approx_count_distinct("id")).alias("share"))
    low = (
        rows.withColumn("place", F.xxhash64("id")).join(F.broadcast(shares), group)
        .where(F.col("place") / 2.0**63 <= 2 * F.col("share") - 1).drop("share").distinct()
    )
    turn = F.row_number().over(Window.partitionBy(group).orderBy("place", "id"))
    return low.withColumn("turn", turn).where(F.col("turn") <= count).select(rows.columns)


def train_language(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                   sample: int = SAMPLE) -> LanguageModel:
    """Fit the machines on at most ``sample`` documents of each language, picked by a hash of the id.

    Rows without an id, a text or a language are left out. An id that is
    repeated within a language counts once, with its first text in byte order.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    picked = pick_each(docs.select("id", "lang"), "lang", sample)
    rows = (
        docs.join(F.broadcast(picked), ["id", "lang"])  # ``sample`` ids a language at most
        .groupBy("id", "lang").agg(F.min("text").alias("text")).select("lang", "text")
        .mapInArrow(_share_rows, "lang string, shares binary").toArrow()
    )
    langs = np.array(rows["lang"].to_pylist(), object)
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), np.float32).reshape(-1, CELLS)
    families: dict[str, list[str]] = {}
    for code in sorted(set(langs)):
        families.setdefault(family(code), []).append(code)
    machines = {}

    def compare(groups: dict[str, np.ndarray]) -> None:
        for a, b in combinations(sorted(groups), 2):
            rows = np.concatenate([shares[groups[a]], shares[groups[b]]])
            machines[a, b] = fit_machine(rows, np.repeat([1.0, -1.0], [groups[a].sum(), groups[b].sum()]))

    compare({name: np.isin(langs, codes) for name, codes in families.items()})
    for codes in families.values():
        compare({code: langs == code for code in codes})
    return LanguageModel(families, machines)


def _has_letter(text: pa.Scalar) -> bool:
    text = text.as_py()
    return bool(text) and any(map(str.isalpha, text))


def _predictor(model: LanguageModel):
    def predict(batches):
        for batch in pieces(batches, "\ttext"):
            texts = batch.column("\ttext")
            langs, sure = model.predict(letter_shares(texts)) if model.families else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            known = [_has_letter(text) for text in texts]
            rest = [c for c in batch.schema.names if c != "\ttext"]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in rest), pa.array([x if k else UNKNOWN for x, k in zip(langs, known)], pa.string()),
                pa.array(np.where(known, sure, 0.0))], [*rest, "lang_pred", "score"])
    return predict


def predict_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Replace the text column by ``lang_pred`` and ``score`` (confidence from 0 to 1).

    Only the text is looked at. Null texts and texts without a letter get
    ``und`` and 0, as does everything under a model without languages. Other
    columns stay; columns of the two new names are replaced.
    """
    prepare(docs.sparkSession)
    docs = docs.withColumn("\ttext", F.col(text_column)).drop(text_column, "lang_pred", "score")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "\ttext")
    return docs.mapInArrow(_predictor(model), f"{schema}lang_pred string, score double")
