"""Text cleaning and tokenizing as native Spark column expressions.

All of these compile into whole-stage code; none calls Python per row.
Regular expressions use Unicode classes so that accented words survive:
a word character is a letter, a number or '_' (``[\\p{L}\\p{N}_]``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not letters, numbers or '_'.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# A word (run of word characters) that holds at least one decimal digit.
DIGIT_WORD = r"[\p{L}\p{N}_]*\p{Nd}[\p{L}\p{N}_]*"
# White space at either end of a string (spaces, tabs, newlines).
EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove spaces, tabs and newlines at both ends."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    """Trimmed value, NULL when it is NULL or blank."""
    t = trim_ws(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def usable_payload(c) -> Column:
    """The payload byte for byte, or NULL when it is NULL, blank or 'Empty'."""
    t = trim_ws(c)
    return F.when(t.isNull() | (t == "") | (t == "Empty"),
                  F.lit(None).cast("string")).otherwise(_col(c))


def strip_non_ascii(c) -> Column:
    return F.regexp_replace(_col(c), r"[^\x00-\x7f]", "")


def clean_words(c) -> Column:
    """Lower-case, non-word runs to one space, words holding a digit deleted."""
    lowered = F.lower(_col(c))
    spaced = F.regexp_replace(lowered, NON_WORD_RUN, " ")
    return F.regexp_replace(spaced, DIGIT_WORD, "")


def split_nonempty(c) -> Column:
    """Split on spaces and drop empty pieces."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")


def word_tokens(c) -> Column:
    """Cleaned word tokens in text order, repeats kept; NULL text gives []."""
    return split_nonempty(F.coalesce(clean_words(c), F.lit("")))


def run_tokens(c) -> Column:
    """Maximal runs of word characters of the lower-cased text (digits kept)."""
    spaced = F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), NON_WORD_RUN, " ")
    return split_nonempty(spaced)


def word_ngrams(tokens, n: int) -> Column:
    """Arrays of n consecutive tokens joined by a space; [] when too short.

    ``sequence`` counts down when its end is below its start, so short
    arrays are guarded explicitly.  Pass a plain column: the array is
    referenced inside a lambda.
    """
    arr = _col(tokens)
    grams = F.transform(
        F.sequence(F.lit(1), F.size(arr) - n + 1),
        lambda i: F.array_join(F.slice(arr, i, n), " "),
    )
    return F.when(F.size(arr) >= n, grams).otherwise(F.array().cast("array<string>"))


def char_ngrams(text, n: int) -> Column:
    """Every substring of n consecutive code points, in order; [] when too short.

    One regular-expression scan: at each position a lookahead captures the
    next n characters (``.`` matches any code point, newlines included), so
    the cost is linear in the text.  Taking ``substring`` at every position
    instead would walk the UTF-8 bytes from the start each time.
    """
    # The scan moves one UTF-16 unit at a time, so it also stops inside a
    # character made of a surrogate pair; a gram may not start there.
    pattern = f"(?s)(?=([^\\x{{DC00}}-\\x{{DFFF}}].{{{n - 1}}}))"
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(pattern), 1)


def collapse_ws(c) -> Column:
    """Every run of white space becomes one space."""
    return F.regexp_replace(_col(c), r"\s+", " ")
