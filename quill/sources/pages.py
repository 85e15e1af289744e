"""Fetched web pages: visible text of the html as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quill.functions.text import EDGE_SPACE

# Elements removed with their content, comments, then every remaining tag.
SCRIPT_BLOCK = r"(?is)<script\b[^>]*>.*?</script\s*>"
STYLE_BLOCK = r"(?is)<style\b[^>]*>.*?</style\s*>"
COMMENT = r"(?s)<!--.*?-->"
TAG = r"<[^>]*>"
# Character references decoded in the visible text; '&amp;' goes last so that
# '&amp;lt;' reads as the text '&lt;'.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))
# Phrases shorter than this many words are navigation or boilerplate.
MIN_PHRASE_WORDS = 8


def strip_markup(html) -> Column:
    c = F.col(html) if isinstance(html, str) else html
    for pattern in (SCRIPT_BLOCK, STYLE_BLOCK, COMMENT, TAG):
        c = F.regexp_replace(c, pattern, "")
    for entity, char in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def visible_text(html, min_words: int = MIN_PHRASE_WORDS) -> Column:
    """Lines of long phrases of a page, letters only, joined by newlines.

    Lines are split into phrases at runs of two or more spaces; phrases of
    fewer than ``min_words`` words or holding '<' are dropped, and every
    character that is not an ASCII letter becomes a space.
    """
    text = strip_markup(html)
    phrases = F.flatten(F.transform(F.split(text, "\n"), lambda line: F.split(line, " {2,}")))
    trimmed = F.transform(phrases, lambda p: F.regexp_replace(p, EDGE_SPACE, ""))
    kept = F.filter(trimmed, lambda p: (p != "") & (F.size(F.split(p, " ")) >= min_words)
                    & ~p.contains("<"))
    letters = F.transform(kept, lambda p: F.regexp_replace(p, "[^a-zA-Z]", " "))
    return F.array_join(letters, "\n")
