"""Token alignment against a plain alignment with the tokenizers' own output."""

import hashlib
import os
from collections import Counter

import pytest

from spotframe.llm import token_alignment

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")

#: Made-up texts: null, empty, blank, several scripts, special tokens as text, long words and repeats.
TEXTS = [
    None, "", " ", "\n", "one two three", "one two three", "  two  spaces\tand tabs \r\n", "It's 3.5% (naïve) — déjà vu…",
    "中文 текст שלום ไทย 🙂🙂🏽", "<|endoftext|> <s> </s> <unk> <0x0A>", "space▁mark", "x" * 3000, "unaffordable " * 500,
    "\x00\x1f​ﬁ", "a b　c", "antidisestablishmentarianism pseudopseudohypoparathyroidism",
]


def plain(text, byte_level, pieces):
    """Groups of ids found byte by byte; None where the tokens do not spell the text."""
    letters = token_alignment.byte_level_letters()
    spelled = (" " + (text or "")).encode()
    if not text:
        return None
    found = byte_level.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in token)) for i, token in zip(found.ids, found.tokens)]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(t for _, t in a) != spelled or b"".join(t for _, t in b) != spelled:
        return None
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if at_a <= at_b:
            token = a.pop()
            left.append(token[0])
            at_a += len(token[1])
        else:
            token = b.pop()
            right.append(token[0])
            at_b += len(token[1])
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_matches_the_tokenizers(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    byte_level = tokenizers.Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string")
    aligned = token_alignment.align_tokens(docs, *files)
    found = token_alignment.add_link_counts(aligned, *files).orderBy("doc_id").collect()
    digests = [r["groups"] for r in token_alignment.align_tokens(docs, *files, digest=True).orderBy("doc_id").collect()]

    expected = [plain(text, byte_level, pieces) for text in TEXTS]
    assert [i for i, groups in enumerate(expected) if groups is None] == [0, 1, 10]
    counts = Counter((left[-1], right[-1]) for groups in expected if groups for left, right in groups)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row, groups, digest in zip(found, expected, digests):
        links = [(left[-1], right[-1]) for left, right in groups or []]
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups or [])
        assert row["groups"] == listed
        assert digest == (hashlib.sha256(listed.encode()).hexdigest() if listed else "")
        assert (row["n_a"], row["n_b"]) == tuple(sum(len(g[side]) for g in groups or []) for side in (0, 1))
        assert (row["n_groups"], row["n_links"]) == (len(links), len(links))
        assert row["n_best"] == sum(counts[link] == highest[link[1]] for link in links)
        assert row["count_sum"] == sum(counts[link] for link in links)


def test_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.add_link_counts(token_alignment.align_tokens(none, *files), *files).count() == 0
