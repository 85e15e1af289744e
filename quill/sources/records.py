"""Flat record dump files: ``ID<sep>TEXT<rec>ID<sep>TEXT...`` per file.

Separators are parameters per layout.  Records are split inside each row
with array functions (no shuffle); malformed records are returned apart
for a quarantine table instead of being dropped silently.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.text import trim_ws

# Record and field separators of the two dump layouts.
LAYOUTS = {"new": ("###", "||"), "old": ("##", "|")}


def _by_layout(layouts: dict[str, tuple[str, str]], index: int, regex: bool):
    expr = None
    for name, seps in layouts.items():
        value = re.escape(seps[index]) if regex else seps[index]
        expr = (F.when(F.col("layout") == name, F.lit(value)) if expr is None
                else expr.when(F.col("layout") == name, F.lit(value)))
    return expr


def parse_records(dumps: DataFrame, layouts: dict[str, tuple[str, str]] | None = None):
    """Split dump files into records.

    Returns ``(records, quarantine)``: records as (dump_id, position, kind,
    article_id, text) and malformed ones as (dump_id, path, kind, position,
    reason, record).  Blank pieces are not records; positions count records
    from 1.  A file of unknown layout is one malformed record without position.
    """
    layouts = layouts or LAYOUTS
    rec_sep = _by_layout(layouts, 0, regex=True)
    fld_sep = _by_layout(layouts, 1, regex=False)
    pieces = F.filter(F.split(F.col("content"), rec_sep), lambda r: trim_ws(r) != "")
    exploded = dumps.select("dump_id", "path", "kind", fld_sep.alias("_sep"),
                            F.posexplode(pieces).alias("_pos", "record"))
    at = F.expr("instr(record, _sep)")
    raw_id = trim_ws(F.expr("substring(record, 1, instr(record, _sep) - 1)"))
    rest = F.expr("substring(record, instr(record, _sep) + length(_sep))")
    text = F.replace(rest, F.col("_sep"), F.lit(" "))
    parsed = exploded.select(
        "dump_id", "path", (F.col("_pos") + 1).cast("int").alias("position"), "kind", "record",
        (at > 0).alias("_has_sep"),
        F.when(raw_id.rlike("^[0-9]+$"), raw_id.try_cast("bigint")).alias("article_id"),
        F.when(trim_ws(text).isin("", "Empty"), F.lit(None).cast("string")).otherwise(text).alias("text"))
    ok = F.col("_has_sep") & F.col("article_id").isNotNull()
    records = parsed.filter(ok).select("dump_id", "position", "kind", "article_id", "text")
    malformed = parsed.filter(~ok).select(
        "dump_id", "path", "kind", "position",
        F.when(F.col("_has_sep"), "bad_id").otherwise("no_separator").alias("reason"), "record")
    known = F.coalesce(F.col("layout").isin(*layouts), F.lit(False))
    unread = dumps.filter(~known).select(
        "dump_id", "path", "kind", F.lit(None).cast("int").alias("position"),
        F.lit("unknown_layout").alias("reason"), F.col("content").alias("record"))
    return records, malformed.unionByName(unread)
