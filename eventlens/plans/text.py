"""Text-line jobs over ``word_lines``: word counts and per-line windows.

Words are the non-empty pieces of a line between single U+0020 spaces,
compared exactly (case and Unicode form matter). A line is one ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import words
from eventlens.operators.scan import Step, scan
from eventlens.operators.windows import time_windows
from eventlens.sources.logs import read_log, records
from eventlens.sources.text import read_text

_LINES = "(SELECT DISTINCT seq, line FROM word_lines)"
_WORDS = f"""
(SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY i) AS INTEGER) AS pos, word FROM (
   SELECT seq, unnest(string_split(line, ' ')) AS word, generate_subscripts(string_split(line, ' '), 1) AS i
   FROM {_LINES} l) x
 WHERE word <> '')
"""

WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS occurrences FROM {_WORDS} w GROUP BY word"

FLAT_MAP_SPLIT_SQL = f"SELECT seq, pos, word FROM {_WORDS} w"

WORD_COUNT_RUNNING_SQL = f"""
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS running_count FROM {_WORDS} w
"""

WINDOW_TUMBLING_ARRIVAL_SQL = """
SELECT line, make_timestamp(CAST(floor(epoch_us(arrival_ts) / 5000000) * 5000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST(floor(epoch_us(arrival_ts) / 5000000) * 5000000 + 5000000 AS BIGINT)) AS window_end,
       COUNT(*) AS lines
FROM (SELECT DISTINCT seq, line, arrival_ts FROM word_lines) l
GROUP BY 1, 2, 3
"""


def split_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word: the line's other columns, ``pos`` (1-based) and ``word``."""
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, F.posexplode(words(line_col)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every word over all lines (pre-aggregated per task before the shuffle)."""
    return (lines.select(F.explode(words(line_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all text lines, case-sensitively."""
    return count_words(records(spark, base_dir, "word_lines", "line"))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts over text files or a folder of them (each physical line counted)."""
    return count_words(read_text(spark, path), "value")


def flat_map_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line split into words, one row per word with its 1-based position."""
    return split_words(records(spark, base_dir, "word_lines", "line")).select("seq", "pos", "word")


def running_word_counts(occurrences: DataFrame, **kw) -> DataFrame:
    """For each (seq, pos, word) occurrence, the word's count so far in (seq, pos) order.

    Repeated deliveries of a line give identical occurrences, dropped inside
    the scan. A very frequent word is spread over many tasks by the blocked scan.
    """
    occ = occurrences.withColumn("_occ", F.struct("seq", "pos"))
    d = scan(occ, ["word"], ["seq", "pos"], [Step("running_count", "count", F.lit(1))], dedupe_on="_occ", **kw)
    return d.drop("_occ")


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence in arrival order with how often the word occurred so far."""
    lines = read_log(spark, base_dir, "word_lines").select("seq", "line")
    return running_word_counts(split_words(lines)).select("seq", "pos", "word", "running_count")


def window_tumbling_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical lines counted in 5-second windows of arrival time."""
    lines = records(spark, base_dir, "word_lines", "line", "arrival_ts")
    d = time_windows(lines, ["line"], "arrival_ts", "5 seconds", None, [F.count(F.lit(1)).alias("lines")])
    return d.select("line", "window_start", "window_end", "lines")
