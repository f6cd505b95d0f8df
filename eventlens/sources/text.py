"""Plain text input: one string row per line from files or folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Lines end at "\n" only, so a carriage return inside a line stays part of it.
LINE_SEP = "\n"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a folder of text files as rows with one column, ``value``."""
    return spark.read.option("lineSep", LINE_SEP).text(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of text files as a stream; files added later are picked up."""
    reader = spark.readStream.option("lineSep", LINE_SEP)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def write_text(df: DataFrame, path: str, col: str = "value", files: int | None = None) -> None:
    """Write one string column as UTF-8 text files, one line per row."""
    out = df.select(col)
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").option("lineSep", LINE_SEP).text(path)
