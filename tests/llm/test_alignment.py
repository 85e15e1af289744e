"""Token alignment against a plain look at the byte ranges of both tokenizers."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from quill.llm import alignment

SCHEMA = "doc_id long, text string, pairs string, n_a long"


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return (alignment.ByteTokens(os.path.join(folder, "byte_bpe_50k.json")),
            alignment.PieceTokens(os.path.join(folder, "piece_bpe_32k.model")))


def expected(rows: list[tuple]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}

    def of_b(i: int) -> bytes:
        piece = two.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()

    aligned = []
    for _, text, *_ in rows:
        a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(f" {text or ''}", add_special_tokens=False).ids]
        b = [(i, of_b(i)) for i in two.encode(text or "")]
        if not text or b"".join(x for _, x in a) != b" " + text.encode() or b"".join(x for _, x in b) != b" " + text.encode():
            aligned.append(([], [], [], []))
            continue
        ends = [dict(zip(np.cumsum([len(x) for _, x in side]).tolist(), [i for i, _ in side])) for side in (a, b)]
        groups, start = [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(i) for at, i in side.items() if start < at <= end) for side in ends))
            start = end
        aligned.append((a, b, groups, [(ends[0][e], ends[1][e]) for e in ends[0].keys() & ends[1].keys()]))
    counts = Counter(link for *_, links in aligned for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(((row[0], len(a), len(b), len(groups), len(links), ";".join(groups), sum(counts[x] == most[x[1]] for x in links),
                    sum(counts[x] for x in links)) for row, (a, b, groups, links) in zip(rows, aligned)), key=repr)


def found(spark, rows: list[tuple], vocabularies) -> list[tuple]:
    out = alignment.rate_links(alignment.align_texts(spark.createDataFrame(rows, SCHEMA), *vocabularies))
    return sorted(map(tuple, out.collect()), key=repr)


def test_equal_to_plain_ranges(spark, vocabularies):
    texts = ["Hello wonderful tokenizers", "  two  blanks ", "naïve façade, 12345 prices", "日本語のテキスト 🙂 ok", "<|endoftext|> </s> <unk>", "a\n\n\tb ",
             "▁ stands for a blank", "", None, " ", "x" * 3000, "=" * 70 + "unlikelihood", "Hello wonderful tokenizers", "\u0000   end", "é" * 40 + "́"]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(None, "no id", "x", 7), (0, texts[0], "x", 7)]
    assert found(spark, rows, vocabularies) == expected(rows)


def test_long_run_of_blanks(spark, vocabularies):
    rows = [(1, " " * 1_200_000 + "x", "x", 7)]
    (one,) = found(spark, rows, vocabularies)
    assert one[0] == 1 and one[3] == one[4] > 0


def test_empty_table(spark, vocabularies):
    assert found(spark, [], vocabularies) == []


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_find_all_common_ends(work):
    rng = np.random.default_rng(work)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        at_a, at_b = alignment.common_ends(a, b, work)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        borders = alignment.merge_pieces(a, b, work)
        assert np.diff(borders.sum(1)).max(initial=0) <= work + 1
