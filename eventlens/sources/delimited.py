"""Typed ingestion of headerless comma-separated log lines.

Each line is split on ',' with trailing empty fields dropped (empty middle
fields stay ''), and its fields are read by position into the record type of
its source. Extra fields are ignored. A line with too few fields is
``short``; a line with a required number that is not an optional sign plus
ASCII digits within its type's range is ``bad_number``. Bad lines are kept
aside with their reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields, strict_int, strict_long

# Field layout of each source: (name, type) in line order; types are the
# record types of the typed logs.
LAYOUTS = {
    "sensor": [("id", "string"), ("ts", "bigint"), ("vc", "int")],
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"), ("behavior", "string"),
                 ("ts", "bigint")],
    "marketing": [("user_id", "bigint"), ("behavior", "string"), ("channel", "string"), ("ts", "bigint")],
    "ad_click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"), ("city", "string"),
                 ("ts", "bigint")],
    "login": [("user_id", "bigint"), ("ip", "string"), ("event_type", "string"), ("ts", "bigint")],
    "order": [("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string"), ("ts", "bigint")],
    "receipt": [("tx_id", "string"), ("pay_channel", "string"), ("ts", "bigint")],
}


def _parse(field: Column, typ: str) -> Column:
    if typ == "bigint":
        return strict_long(field)
    if typ == "int":
        return strict_int(field)
    return field


def _numbers_ok(fields: Column, layout) -> Column:
    checks = [_parse(fields[i], t).isNotNull() for i, (_, t) in enumerate(layout) if t != "string"]
    ok = F.lit(True)
    for c in checks:
        ok = ok & c
    return ok


def classify(lines: DataFrame, line_col: str = "line", source_col: str = "source") -> DataFrame:
    """Add ``fields`` (array of strings), ``ok`` and ``reason`` to each line."""
    d = lines.withColumn("fields", split_fields(F.col(line_col)))
    n = F.size("fields")
    reason = F.lit("unknown_source")
    for source, layout in reversed(list(LAYOUTS.items())):
        per = (F.when(n < len(layout), F.lit("short"))
               .when(~_numbers_ok(F.col("fields"), layout), F.lit("bad_number")))
        reason = F.when(F.col(source_col) == source, per).otherwise(reason)
    return d.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def typed(classified: DataFrame, source: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The well-formed lines of one source as typed records (``keep`` columns first)."""
    layout = LAYOUTS[source]
    fields = F.col("fields")
    cols = [F.col(k) for k in keep] + [_parse(fields[i], t).alias(name) for i, (name, t) in enumerate(layout)]
    return classified.filter((F.col("source") == source) & F.col("ok")).select(*cols)


def quarantine(classified: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejected lines unchanged, with seq, source and reason."""
    return classified.filter(~F.col("ok")).select("seq", "source", line_col, "reason")
