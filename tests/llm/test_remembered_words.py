"""Words that a task has met are not encoded again, and all ids of a slice are decoded at once."""

import os

import pytest
import sentencepiece

import quill.llm.pieces
from quill.llm.pieces import SHORT, PieceCoder


def coder():
    return PieceCoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_words_of_earlier_texts_are_remembered(monkeypatch):
    pieces, encoded = coder(), []
    plain = pieces.encode_sorted
    monkeypatch.setattr(pieces, "encode_sorted", lambda words: plain(encoded.append(len(words)) or words))
    # Made up for the test: 150,000 different words.
    texts = [" ".join(f"w{n:x}" for n in range(start, start + 50_000)) for start in range(0, 150_000, 50_000)]
    first = [pieces.encode([text]).to_pylist() for text in texts]
    assert [pieces.encode([text]).to_pylist() for text in texts] == first
    assert sum(encoded) == 150_000


def test_bytes_of_a_slice_follow_its_texts():
    pieces = coder()
    texts = ["one two", None, "", " é\U0001F600\n\x00", "a�"]
    assert pieces.decode_bytes(pieces.encode(texts)).to_pylist() == [f" {t}".encode() if t else b"" for t in texts]


def test_remembered_words_stay_within_their_bound(monkeypatch):
    monkeypatch.setattr(quill.llm.pieces, "REMEMBERED", 1000)
    pieces = coder()
    for start in range(0, 4000, 800):
        pieces.encode([" ".join(f"w{n:x}" for n in range(start, start + 800))])
        assert len(pieces._known) <= 1000


@pytest.mark.parametrize("size", [1, 2, SHORT - 2, SHORT - 1, SHORT, SHORT + 1, 3 * SHORT])
def test_words_of_any_length_get_the_ids_of_the_merges(size):
    pieces = coder()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Made up for the test: letters, line ends and signs that the vocabulary lacks.
    texts = [(part * size)[:size] for part in ("a", "internationalization", "the\nend", "\U0001F600x", "ßtraße.", "\n", "=-=", "日本語の")]
    assert pieces.encode(texts).to_pylist() == [library.encode(t) for t in texts]
    assert pieces.encode([" ".join(texts)]).to_pylist() == [library.encode(" ".join(texts))]
