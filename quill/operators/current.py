"""Last-wins views: one current row per article, per article and record kind.

Deliveries and records are merged with ``max`` over an ordering struct
instead of a ``row_number`` window: the aggregate is combined map-side, so
an article holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.text import blank_to_null, trim_ws, usable_payload

VALID_CATEGORIES = (0, 1, 2, 3, 4)


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per ``keys``, the row that is largest by ``order`` then by the other columns.

    NULL compares lowest in every field, and the remaining columns make the
    pick deterministic when the ordering columns tie.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, "_row.*").select(*df.columns)


def current_articles(articles: DataFrame) -> DataFrame:
    """One row per article_id: latest ``loaded_at``, then higher batch, then larger title.

    The title stays raw here; ``clean_current`` trims it.
    """
    return latest_by(articles, ["article_id"], ["loaded_at", "batch", "title"])


def clean_current(current: DataFrame) -> DataFrame:
    """Trimmed title and url (blank -> NULL), the title as delivered, and a label for valid train rows."""
    return current.select(
        "article_id", F.col("title").alias("raw_title"),
        blank_to_null("title").alias("title"),
        lower_title("title").alias("title_key"),
        blank_to_null("url").alias("url"),
        "category", "split", "batch", "loaded_at",
        F.when((F.col("split") == "train") & F.col("category").isin(*VALID_CATEGORIES),
               F.col("category")).alias("label"),
    )


def is_valid_row(split="split", category="category"):
    """Train rows carry a category 0-4, test rows none."""
    s, c = F.col(split), F.col(category)
    return F.coalesce(
        ((s == "train") & c.isin(*VALID_CATEGORIES)) | ((s == "test") & c.isNull()),
        F.lit(False))


def current_records(page_records: DataFrame) -> DataFrame:
    """Per (article_id, kind) the record with the latest written_at, then larger record_id."""
    recs = page_records.select("article_id", "kind", "written_at", "record_id", "payload")
    return latest_by(recs, ["article_id", "kind"], ["written_at", "record_id"])


def current_text(page_records: DataFrame, kind: str = "text") -> DataFrame:
    """(article_id, body): usable payload of the current record of one kind, or NULL."""
    text = page_records.filter(F.col("kind") == kind)
    return current_records(text).select("article_id", usable_payload("payload").alias("body"))


def lower_title(c="title"):
    """Lower-cased title without white space at the ends."""
    return F.lower(trim_ws(c))
