"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Label every linked vertex with the smallest vertex it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Returns
    ``vertex`` and ``root`` for all vertices but the roots themselves.

    Alternates two contractions until nothing changes: every vertex hands its
    larger neighbours, then its smaller ones, to the smallest vertex it sees.
    The number of turns grows with the logarithm of the longest chain. Each
    turn's links go to the session's checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("root"))
        .distinct().checkpoint()
    )
    before = None
    while True:
        now = state.select(F.count("*"), F.sum(F.xxhash64("vertex", "root").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return state
        before = now
        both = state.union(state.select("root", "vertex")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select("v", "m")
        state = smaller.union(least).toDF("vertex", "root").distinct().checkpoint()
