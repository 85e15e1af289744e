"""Chats, urls, archives, vectors and the pipeline on small rows made up for the tests."""

import random

import numpy as np

import corpus_pipeline
from quill.llm import archives, perspectives, urls, vectors
from tests.conftest import data_root


def test_each_participant_becomes_the_assistant(spark):
    # An invented chat.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Yo"), (1, 2, "bob", "Yo"), (1, 3, None, None), (2, 0, "system", "alone")]
    out = perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by = {r["participant"]: r for r in out}
    assert set(by) == {"ann", "bob", "unknown"} and len(out) == 3
    assert by["bob"]["text"] == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
                                 "<|im_start|>assistant\nYo<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [by["bob"]["text"][s["start"]:s["end"]] for s in by["bob"]["spans"]] == ["Yo<|im_end|>\n"]


def test_url_rules_and_parts(spark):
    given = {"http://a.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
             "x://example.org/en/2#f": ("example.org", "/en/2", "org/", "allow"), "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"), "http://b.com/de/9": ("b.com", "/de/9", "com/de/", "block"),
             "http://notorg/": ("notorg", "/", None, None), "http://x.org": ("x.org", "", None, None), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(given)], "page_id long, url string")
    for r, (host, path, rule, verdict) in zip(urls.judge_urls(pages).orderBy("page_id").collect(), given.values()):
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.where("false")).count() == 0


def test_url_characters_decide_without_a_rule(spark):
    pick = random.Random(1)
    page = lambda host, kind: f"http://{host}/{kind}/{''.join(pick.choices('abc' if kind == 'fr' else 'xyz', k=12))}"
    rows = [page("a.com", kind) for kind in ("fr", "de") for _ in range(200)] + [page("b.net", kind).replace(f"/{kind}/", "/q/") for kind in ("fr", "de") for _ in range(20)]
    out = urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).where("rule is null").orderBy("page_id").collect()
    assert [r["verdict"] for r in out] == ["allow"] * 20 + ["block"] * 20


def test_archives_round_trip(spark):
    html = {1: "<p>é</p>", 2: "same", 3: "same", 4: None, 5: "", 6: "x" * 3_000_000, 7: "same", 8: "a\r\n\r\nWARC/1.1\r\n"}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://t.test/{i} b\n", h) for i, h in html.items()], "page_id long, url string, html string")
    index = archives.write_archives(pages)
    for place in index.collect():
        record = archives.read_record(place["bundle"], place["frame"], place["at"], place["size"])
        assert record["WARC-Record-ID"] == f"<urn:page:{place['page_id']}>"
    rows = {r["page_id"]: r for r in archives.read_archives(index).collect()}
    first = {3: 2, 7: 2, 5: 4}
    for i, h in html.items():
        payload = (h or "").encode()
        assert tuple(rows[i])[1:] == (len(payload), archives.payload_digest(payload), "revisit" if i in first else "response", first.get(i))
    assert archives.read_archives(archives.write_archives(pages.where("false"))).count() == 0


def test_vectors_equal_brute_force(spark):
    noise = np.random.default_rng(7)
    base = noise.standard_normal((30, 16))
    x = np.vstack([base + noise.standard_normal(base.shape) * s for s in (0, 0, 0.1, 0.2, 0.3)])
    labels = [int(v) for v in noise.integers(0, 2, len(x))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0] * 16, None), (904, [], 1), (905, [None] + [1.0] * 15, 1)]
    rows = [(i, [float(a) for a in v], label) for i, (v, label) in enumerate(zip(x, labels))]
    out = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels) & ~np.eye(len(x), dtype=bool)
    assert sum(out[i]["n_links"] for i in range(len(x))) >= 0.95 * near.sum()
    assert all(out[i]["n_links"] <= near[i].sum() for i in range(len(x)))
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i, _, _ in odd)


def test_pipeline_keeps_clean_documents(spark):
    out = corpus_pipeline.run(spark, data_root("sf0.001"))
    before = spark.read.parquet(data_root("sf0.001") + "/documents.parquet").count()
    assert out.columns == ["doc_id", "n_tokens", "ids", "restored"]
    assert before / 2 < out.count() < before and out.where("not restored").count() == 0
