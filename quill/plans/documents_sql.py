"""SQL (DuckDB dialect) stating the shared document views, for equivalence tests.

Each constant is a list of common table expressions; a query's own SQL
starts with ``WITH`` and the views it needs.  Tables are referenced by
their names (articles, page_records, stop_words, lemmas, ...).
"""

TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"

# Current article row and its trimmed fields.
CURRENT_ARTICLES = r"""
cur_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY loaded_at DESC, batch DESC,
           title DESC NULLS LAST, url DESC NULLS LAST, category DESC NULLS LAST, split DESC NULLS LAST) AS rn
    FROM articles) WHERE rn = 1),
cur AS (
  SELECT article_id, title AS raw_title,
         nullif(regexp_replace(title, '^\s+|\s+$', '', 'g'), '') AS title,
         lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title_key,
         nullif(regexp_replace(url, '^\s+|\s+$', '', 'g'), '') AS url,
         category, split, batch, loaded_at,
         CASE WHEN split = 'train' AND category IN (0, 1, 2, 3, 4) THEN category END AS label
  FROM cur_raw)"""

# Current record per article and kind, and the usable current page text.
CURRENT_RECORDS = r"""
rec_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id, kind ORDER BY written_at DESC, record_id DESC,
           payload DESC NULLS LAST) AS rn
    FROM page_records) WHERE rn = 1),
body AS (
  SELECT article_id,
         CASE WHEN payload IS NULL OR regexp_replace(payload, '^\s+|\s+$', '', 'g') IN ('', 'Empty')
              THEN NULL ELSE payload END AS body
  FROM rec_cur WHERE kind = 'text')"""

# Current articles with their document text.
DOCS = CURRENT_ARTICLES + "," + CURRENT_RECORDS + r""",
docs AS (
  SELECT c.*, b.body, b.body IS NOT NULL AS has_body,
         CASE WHEN b.body IS NOT NULL THEN coalesce(c.raw_title, '') || ' ' || b.body
              ELSE coalesce(c.raw_title, '') END AS doc
  FROM cur c LEFT JOIN body b USING (article_id))"""

# Stop words and the chosen base form per term.
DICTIONARIES = r"""
stop AS (
  SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_words
  WHERE lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) <> ''),
lem AS (
  SELECT term, pos, lemma, senses FROM (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY senses DESC,
           CASE pos WHEN 'n' THEN 1 WHEN 'v' THEN 2 WHEN 'a' THEN 3 WHEN 'r' THEN 4 ELSE 5 END,
           lemma, pos) AS rn
    FROM lemmas) WHERE rn = 1)"""

CLEAN_WORDS = (r"regexp_replace(regexp_replace(lower({x}), '[^\p{{L}}\p{{N}}_]+', ' ', 'g'),"
               r" '[\p{{L}}\p{{N}}_]*\p{{Nd}}[\p{{L}}\p{{N}}_]*', '', 'g')")


def word_list(x: str) -> str:
    """SQL for the cleaned word tokens of expression ``x`` as a list."""
    return f"list_filter(string_split({CLEAN_WORDS.format(x=x)}, ' '), lambda t: t <> '')"


# Token rows of the documents: before lemmatizing (tok_nostop) and after (tok).
TOKENS = DOCS + "," + DICTIONARIES + r""",
tok_list AS (SELECT article_id, """ + word_list("doc") + r""" AS t FROM docs),
tok_raw AS (SELECT article_id, unnest(t) AS token, generate_subscripts(t, 1) AS pos FROM tok_list),
tok_nostop AS (SELECT * FROM tok_raw WHERE token NOT IN (SELECT word FROM stop)),
tok_lem AS (
  SELECT r.article_id, r.pos, coalesce(l.lemma, r.token) AS token
  FROM tok_nostop r LEFT JOIN lem l ON l.term = r.token),
tok AS (SELECT * FROM tok_lem WHERE token NOT IN (SELECT word FROM stop))"""
