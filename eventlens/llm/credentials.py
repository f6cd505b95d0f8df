"""Secrets in texts: known forms by pattern, and other random strings by two Markov models.

One model has the character pairs of random strings, the other those of ordinary
words and identifiers. A long string is a secret where the first explains it
clearly better. All work stays in Spark's own functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
STRING = "[A-Za-z0-9+/_-]{16,}"  # what the models judge: a run of at least 16 characters
KINDS = "assign", "access", "hex", "random"

FIRST, CODES = 43, 80  # the characters of STRING lie in "+" to "z"
PRIOR = 0.5  # times that every character counts as seen
WEIGHT = 5.0  # pairs that the characters' general shares count for
LIMIT = 10.0  # how much likelier, as a natural logarithm, a random string is than an ordinary one
SAMPLE = 200  # texts that the models learn from, about


def _running_totals(sizes: Column) -> Column:
    """Sums of an array up to each element. Long arrays go in slices, as an array that grows is copied."""
    step = 256
    add = lambda total, size: total + size
    append = lambda totals, size: F.concat(totals, F.array(F.element_at(totals, -1) + size))
    zero = F.lit(0).cast("long")
    slices = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / step).cast("int")), lambda i: F.slice(sizes, F.greatest(i, F.lit(0)) * step + 1, F.lit(step)))
    before = F.aggregate(slices, F.array(zero), lambda totals, part: append(totals, F.aggregate(part, zero, add)))
    within = F.zip_with(slices, before, lambda part, start: F.aggregate(
        F.coalesce(part, F.array().cast("array<int>")), F.array(start), append, lambda totals: F.slice(totals, 2, F.greatest(F.size(totals) - 1, F.lit(0)))))
    return F.flatten(within)


def _spans(text: Column, pattern: str, kind: str, keep) -> Column:
    """Places of the pattern's matches, from left to right without overlaps, where ``keep(group)`` holds.

    ``keep`` gets a function that gives the array of a group's values.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(found, F.length)
    steps = F.zip_with(F.transform(F.slice(F.split(text, pattern), F.lit(1), F.size(found)), F.length), sizes, lambda gap, size: gap + size)
    ends = _running_totals(steps)
    kept = keep(lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
    rank = F.lit(KINDS.index(kind))
    spans = F.transform(F.arrays_zip(sizes.alias("size"), ends.alias("end"), kept.alias("kept")), lambda m: F.struct(
        (m["end"] - m["size"]).alias("start"), rank.alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["kept"].alias("kept")))
    return F.when(text.rlike(pattern), F.filter(spans, lambda span: span["kept"]))


def labelled_strings(docs: DataFrame, texts: int = SAMPLE) -> DataFrame:
    """(string, random) samples from about ``texts`` documents, chosen by a checksum.

    Ordinary strings are the document's words, also joined the way identifiers
    and paths are. Random ones are digests of the same words, in base 64 and as
    hexadecimal digits.
    """
    rows = max(docs.count(), 1)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rows)) < texts)
    words = F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z0-9]+"), F.lit(0)))
    joined = lambda between: F.concat_ws(between, "words")
    ordinary = [joined(" "), joined("_"), joined("-"), joined("/"), F.concat_ws("", F.transform("words", F.initcap)), F.upper(joined("_"))]
    digests = F.concat_ws(" ", F.transform("words", F.md5))
    random = [F.concat_ws(" ", F.transform("words", lambda word: F.base64(F.unhex(F.md5(word))))), digests, F.upper(digests)]
    return chosen.select(words.alias("words")).select(F.inline(F.array(
        *(F.struct(text.alias("string"), F.lit(label).alias("random")) for label, texts_ in ((False, ordinary), (True, random)) for text in texts_))))


def train_pairs(samples: DataFrame) -> list[float]:
    """For every pair of characters, how much likelier the second follows the first in a random string.

    ``samples`` has ``string`` and a boolean ``random``. Without samples of both
    kinds nothing is likelier. The result has one number for each of the
    ``CODES * CODES`` pairs.
    """
    characters = F.split("string", "")
    pairs = F.zip_with(characters, F.slice(characters, 2, F.greatest(F.size(characters), F.lit(1))), lambda a, b: F.concat(a, b))
    counted = (
        samples.where("random is not null").select("random", F.explode(pairs).alias("pair"))
        .where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$")).groupBy("pair")
        .agg(F.count_if("random"), F.count_if(~F.col("random"))).collect()  # one row for each pair of 66 characters at most
    )
    seen = np.zeros((2, CODES, CODES))
    for pair, *counts in counted:
        seen[:, ord(pair[0]) - FIRST, ord(pair[1]) - FIRST] = counts
    # A character rarely seen is followed as characters are in general.
    general = seen.sum(axis=1, keepdims=True) + PRIOR
    general /= general.sum(axis=2, keepdims=True)
    random, ordinary = (seen + WEIGHT * general) / (seen.sum(axis=2, keepdims=True) + WEIGHT)
    return np.log(random / ordinary).ravel().tolist()


def _randomness(string: Column, pairs: list[float]) -> Column:
    """The summed log-likelihood ratio of a string's pairs."""
    table = F.split(F.lit(" ".join(f"{ratio:.4f}" for ratio in pairs)), " ").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, character: Column) -> Column:
        code = F.ascii(character) - FIRST
        ratio = F.when(state["last"] >= 0, F.get(table, state["last"] * CODES + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["sum"] + ratio).alias("sum"))

    return F.aggregate(F.split(string, ""), start, step, lambda state: state["sum"])


def find_secrets(docs: DataFrame, pairs: list[float], column: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (start, rank, end, kind) in order of start and rank.

    Places count code points from 0; ``end`` is exclusive. The kinds are a value
    given to a name such as ``password`` (assign), an access key, a long
    hexadecimal string, and any other string of 16 characters or more, one of
    them a letter, that the models call random. Spans of different known kinds
    may overlap; a random one repeats none of them. A null or empty text has an
    empty array. A column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    always = lambda group: F.transform(group(0), lambda _: F.lit(True))
    # A value behind a name is passed over here, whatever its length.
    other = f"{ASSIGN}|({STRING})"

    def unknown(group) -> Column:
        return F.transform(group(3), lambda string: F.when(
            string.rlike("[A-Za-z]") & ~string.rlike(f"{ACCESS}|{HEX}"), _randomness(string, pairs) >= LIMIT).otherwise(False))

    found = [
        _spans(text, ASSIGN, "assign", lambda group: F.transform(group(2), lambda value: F.length(value) >= 6)),
        _spans(text, ACCESS, "access", always),
        _spans(text, HEX, "hex", always),
        F.when(text.rlike(STRING), _spans(text, other, "random", unknown)),
    ]
    none = F.array().cast("array<struct<start: bigint, rank: int, end: bigint, kind: string, kept: boolean>>")
    spans = F.array_sort(F.concat(*(F.coalesce(kind, none) for kind in found)))
    return docs.withColumn("secrets", F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"), span["kind"].alias("kind"))))
