"""Text probabilities against sums over all ways to cut words, on made-up texts."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spotframe.llm import subword_lm

pytest.importorskip("sentencepiece")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def cuts(word):
    return [[word]] + [[word[:i], *rest] for i in range(1, len(word)) for rest in cuts(word[i:])] if word else []


def test_a_word_sums_over_all_ways_to_cut_it():
    weights = Counter({b" a": 3, b"a": 2, b"b": 2, b" ": 1, b"ab": 4, b" ab": 1, b"ba": 1})
    spelling = subword_lm.weighted_spelling(weights, 2.0)
    for word in (b"a", b"ab", b"abab", b"bbaab"):
        ways = [math.prod(weights[piece] / 16 for piece in cut) for cut in cuts(b" " + word)]
        assert math.isclose(math.exp(spelling.log_probability(word)), sum(ways) * 2 / 16)
        used = Counter()
        spelling.add_expected(word, used)
        expected = Counter()
        for cut, way in zip(cuts(b" " + word), ways):
            for piece in cut:
                expected[piece] += way / sum(ways)
        assert all(math.isclose(used[piece], expected[piece], abs_tol=1e-12) for piece in weights)


def test_probabilities_of_all_next_tokens_add_up_to_one():
    counts = [5, 2, 1, 1]
    totals = subword_lm.Totals(texts=3, words=9, distinct=4, once=2, twice=1)
    known, other = [0.2, 0.1, 0.05, 0.25], 0.4
    total = sum(10 ** totals.word(n, math.log(p)) for n, p in zip(counts, known)) + 10 ** totals.word(0, math.log(other))
    assert math.isclose(total + 10**totals.end, 1)


@pytest.mark.parametrize("common_words", [100_000, 3])
def test_scores_match_a_plain_sum(spark, common_words):
    texts = [
        "The cat the dog", "the CAT", None, "", "the wörds текст 中文", "the dog sat\x1cdown", " \t\n", "unseen " + "w" * 3000,
        "the cat", "the " * 5000, "the cat", "the cat",
    ]
    rows = [(i if i < 10 else 10, t, i % 3 != 1 or None, 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double")
    found = subword_lm.score_texts(docs, PIECES, "learn", common_words=common_words).collect()
    assert len(found) == len(texts)

    def tokens(text):
        return [*map(bytes.decode, subword_lm.words_of(text)), None]

    counts = Counter(token for _, text, learn, _ in rows if learn for token in tokens(text))
    total = counts.total()
    by_id = {row["doc_id"]: row for row in found}
    for i, text, learn, _ in rows:
        row = by_id[i]
        assert row["n_tokens"] == len(tokens(text)) and row["train_tokens"] == total
        assert row["n_known"] == sum(counts[token] > 0 for token in tokens(text))
        base = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in tokens(text))
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["score"] < 0 and math.isfinite(row["score"])
    assert by_id[2]["score"] > by_id[1]["score"] > by_id[4]["score"] > by_id[7]["score"]


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string").withColumn("learn", F.lit(False))
    found = {row["doc_id"]: row for row in subword_lm.score_texts(docs, PIECES, "learn").collect()}
    assert found[1]["train_tokens"] == 0 and found[1]["n_known"] == 0 and found[1]["score"] < found[2]["score"] < 0
    assert subword_lm.score_texts(docs.limit(0), PIECES, "learn").count() == 0
