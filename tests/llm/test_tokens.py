"""Token pieces against the tokenizer itself."""

import os

import numpy as np
import pytest

from spotframe.llm import packing

tokenizers = pytest.importorskip("tokenizers")


def test_pieces_hold_the_tokenizers_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        None, "", "a..b. It's 3.5, x., .", "Ünï. É, ß. Á. été", "<|endoftext|>. <|ENDOFTEXT|>,", "中文. Ⅷ. ½, ΣΑΣ σας ς.",
        "x\t\ty.\r\nz,\n\n.", "İstanbul. K. ſ,", "long " * 9000, "w" * 5000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, file).orderBy("doc_id", "piece").collect()
    tokenizer = tokenizers.Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = [p for p in pieces if p["doc_id"] == i]
        assert [p["length"] for p in own] == [len(expected[at : at + 4096]) for at in range(0, len(expected), 4096)]
        assert [p["start"] for p in own] == list(range(0, len(expected), 4096))
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == expected


def test_words_keep_their_ids_whatever_case_and_marks():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = packing.WordEncoder(file), tokenizers.Tokenizer.from_file(file)
    texts = [
        "The END%%% the end***, It' it'S. it's' (A) a_ A-b! é&&& É?!", "H\u0331. h\u0331, E\u0301! I\u0307. J\u030c",
        "The <|endoftext|> THE <|ENDOFTEXT|>!", "x!!!!!!!! ẞ. ŉ! Ǆ; ΑΣ! K% İ!", "a<\u0338 A=\u0338",
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_recent_words_are_not_tokenized_again(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 5)
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    merges, merged = encoder.letters, []

    class Recorder:
        def encode_to_numpy(self, words):
            merged.extend(filter(None, words.split(packing.WORD_END)))
            return merges.encode_to_numpy(words)

    encoder.letters = Recorder()
    for text in ("one two three", "four five six", "one two", "One TWO"):
        list(encoder.encode([text]))
    assert sorted(merged) == ["five", "four", "one", "six", "three", "two"]
