"""Text operators against brute-force versions, on small texts made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from quill.llm import credentials, decontaminate, language_model, near_copies, pieces, quality

DOCS = "doc_id long, text string, lang string"
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))


def docs_of(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], schema)


def sample_texts(seed, count=120, vocabulary=80):
    pick = random.Random(seed)
    words = [f"Wort{i}" if i % 3 else f"é{i}" for i in range(vocabulary)]
    out = [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(count)]
    for text in out[:40]:  # near copies of all degrees
        parts = text.split()
        for _ in range(pick.randint(0, 6)):
            if parts:
                parts[pick.randrange(len(parts))] = "neu"
        out.append(" ".join(parts))
    return out + [None, "", " \n", "one", "one", LONG, LONG + " end"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination_equals_brute_force(spark):
    texts = sample_texts(1)
    items = [(i, t) for i, t in enumerate([texts[3][:200], texts[5], "one", "wort1 wort2", None, "", LONG[5000:6000]])] + [(1, texts[5])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        at = {}
        for k in range(len(words)):
            at.setdefault(words[k], []).append(k)
        for item, body in items:
            body = split(body)
            for s in range(max(1, len(body) - 12) if body else 0):
                gram = body[s:s + 13]
                for k in at.get(gram[0], []):
                    if words[k:k + len(gram)] == gram:
                        hit.update(range(k, k + len(gram)))
                        found.add(str(item))
        want[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (decontaminate.TABLE_BYTES, 2000):  # one hash table, and several
        rows = decontaminate.contamination(docs_of(spark, texts), bench, table_bytes=limit).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in rows} == want


def test_cut_passages_leaves_the_rest(spark):
    passage = "a b c d e f g h i j k l m"
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    out = decontaminate.cut_passages(docs_of(spark, [f"Start, {passage}. End!", "clean text", None]), bench)
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["Start. End!", "clean text", None]
    assert out.columns == ["doc_id", "text", "lang"]


def test_contamination_without_benchmark_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(docs_of(spark, ["a"]), none).first()["n_hit"] == 0
    assert decontaminate.contamination(docs_of(spark, []), none).count() == 0


# The credentials below are made up.
ACCESS, OPAQUE = "AKIA" + "ABCDEFGH12345678", "aB3dE5fG7hI9" * 3


def test_secrets_of_each_kind(spark):
    texts = ["é token = abcdef", "TOKEN:abc", ACCESS, "x " + "0a" * 12, None, "", f"key {OPAQUE}",
             f"{ACCESS} and {OPAQUE} at https://api.test/v1", f"{ACCESS} {'far ' * 200}{OPAQUE}", "secret:token: abcdefg"]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in credentials.secret_spans(docs_of(spark, texts)).collect()}
    assert found[0] == [("assign", 2, 16)] and found[2] == [("access", 0, 20)] and found[3] == [("hex", 2, 26)]
    assert not any(found[i] for i in (1, 4, 5, 6, 9))
    assert [k for k, _, _ in found[7]] == ["access", "opaque", "endpoint"]
    assert [k for k, _, _ in found[8]] == ["access"]
    clean = credentials.redact_secrets(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert clean[0]["text"] == "é [secret]" and clean[1]["text"] == "TOKEN:abc" and clean[4]["text"] is None


def test_near_copies_equal_brute_force(spark):
    texts = sample_texts(2)
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", lower(t))
    sets = [frozenset(zip(w, w[1:])) if len(w := split(t)) > 1 else frozenset([tuple(w)] if w else []) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_copies.near_copy_groups(docs_of(spark, texts), words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_crowded_near_copies_form_one_group(spark):
    pick = random.Random(5)
    base = [f"b{i}" for i in range(150)]
    copies = [" ".join(w if pick.random() > rate else f"n{pick.random()}" for w in base) for rate in (0.01, 0.03, 0.05) for _ in range(60)]
    rows = near_copies.near_copy_groups(docs_of(spark, copies), words=2).collect()
    assert sum(r["kept"] for r in rows) < 25 and len(rows) == len(copies)


def test_quality_on_held_out_texts(spark):
    pick = random.Random(3)
    good = lambda: " ".join(pick.choices(["the", "house", "stands", "on", "green", "hills", "and", "rivers"], k=60))
    bad = lambda: " ".join(w.upper() + "!!" for w in pick.choices(["buy", "now", "cheap", "pills", "win", "cash"], k=60))
    texts = [good() if i % 2 else bad() for i in range(400)] + [None, ""]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) >= 98
    assert 0 <= scores[400] <= 1 and scores[400] == scores[401]
    assert quality.train_quality(docs, labels.where("quality = 1")) is None
    assert quality.keep_good(docs, None).count() == len(texts)


def test_quality_of_long_texts(spark):
    pick = random.Random(8)
    words = {q: ["".join(pick.choices(letters, k=9)) for _ in range(1500)] for q, letters in ((1, "abcdefghij"), (0, "QRSTUVWXYZ"))}
    good, bad = (lambda n, q=q: " ".join(pick.choices(words[q], k=n)) for q in (1, 0))
    texts = [(good if i % 2 else bad)(200) for i in range(300)] + [bad(200_000), good(200_000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    docs = docs_of(spark, texts)
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, quality.train_quality(docs, labels)).collect()}
    assert scores[300] < 0.1 and scores[301] > 0.9
    # Long texts alone are enough to learn from.
    docs = docs_of(spark, [(good if i % 2 else bad)(6000) for i in range(40)])
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, quality.train_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(40))


def test_pieces_equal_the_library_and_decode(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = sample_texts(4) + ["  two  blanks ", "tab\tnew\nline", "aaaaaaaaaaaaaaa", "日本語 🙂", "=====-----", "1234567 888888"]
    rows = pieces.encode_texts(docs_of(spark, texts), pieces.PieceCoder.load(path)).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [r["ids"] for r in rows] == [library.encode(t or "") for t in texts]
    assert all(r["restored"] is (None if t is None else True) for r, t in zip(rows, texts))


def test_text_probability_equals_brute_force(spark):
    texts = sample_texts(6)
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + ["\n"]
    held = lambda i: i % 4 == 1
    alone, pairs, before = Counter(), Counter(), Counter()
    for i, text in enumerate(texts):
        if not held(i):
            words = split(text)
            alone.update(words)
            pairs.update(zip(["\t", *words], words))
            before.update(["\t", *words[:-1]])
    total = sum(alone.values())
    chance = lambda w: (alone[w] + 0.5) / (total + 0.5 * (len(alone) + 1))
    for shard in (3_000_000, 500):
        from pyspark.sql import functions as F
        rows = language_model.score_texts(docs_of(spark, texts), F.col("doc_id") % 4 == 1, prior=20.0, shard=shard).collect()
        assert len(rows) == len(texts)
        for r in rows:
            words = split(texts[r["doc_id"]])
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in alone for w in words), total)
            assert math.isclose(r["base_score"], sum(math.log10(chance(w)) for w in words), abs_tol=1e-6)
            model = sum(math.log10((pairs[p, w] + 20 * chance(w)) / (before[p] + 20)) for p, w in zip(["\t", *words], words))
            assert abs(r["score"] - model) <= language_model.STEP * len(words)


def test_digest_of_spans(spark):
    from pyspark.sql import functions as F
    row = credentials.secret_spans(docs_of(spark, ["token=abcdef"])).select(F.sha2(credentials.joined(F.col("spans")), 256)).first()
    assert row[0] == hashlib.sha256(b"assign:0:12").hexdigest()
