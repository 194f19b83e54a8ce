"""Text operators against brute-force versions on small made-up rows, odd ones included."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotframe.llm import chat, credentials, language, mixing, packing, quality, quality_rules, sharding, simhash, vector_index
from spotframe.llm.automata import infer_automaton
from spotframe.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0d]+")
#: Made-up texts: null, empty, blank, repeated, very long and in several scripts.
ODD = [None, "", " \n\t", "one", "one two three\none two three\n", "ß É ünï. " * 40, "a b c d e f g h i " * 9000, "中文 текст", "###$$$ %%% 12"]


def documents(spark, texts, extra=""):
    rows = [(i, t, "made up") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra or 'note'} string")


def test_languages_are_learned_and_odd_texts_are_unknown(spark):
    words = {"xx": "alpha beta gamma delta", "yy": "один два три четыре"}
    rows = [(i, words[lang], lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language.identify_language(documents(spark, ["gamma beta", "три два", *ODD], "lang_pred"), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found[:2]] == ["xx", "yy"]
    assert [r["lang_pred"] for r in found[2:5]] == ["und"] * 3
    assert all(0 <= r["lang_score"] <= 1 for r in found)
    kept = language.keep_identified(documents(spark, ["gamma beta", None, "12"]), model)
    assert kept.columns == ["doc_id", "text", "note"] and [r["doc_id"] for r in kept.collect()] == [0]


def test_texts_unlike_every_learned_language_are_dropped(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where(F.col("text").rlike("[a-z]{2}"))
    model = language.fit_languages(docs)
    assert language.keep_identified(docs, model).count() == docs.count()
    # Made-up texts in no learned language, and a short one in a learned language with a number.
    rng = np.random.default_rng(3)
    noise = ["".join(rng.choice(list("bcdfghjklmnpqrstvwxz "), n)) for n in (60, 600)]
    odd = documents(spark, [*noise, "Съешь ещё этих мягких французских булок", "the and 4734663219866878"])
    assert [r["doc_id"] for r in language.keep_identified(odd, model).collect()] == [3]


def test_without_labels_every_language_is_unknown(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit_languages(empty) is None
    assert {r["lang_pred"] for r in language.identify_language(documents(spark, ODD), None).collect()} == {"und"}


def brute_measures(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_ledger_measures_match_brute_force(spark):
    texts = [*ODD, "a b c d e f g h x a b c d e f g h", "a b c d e f g a b c d e f g a", "q\x1cr s t"]
    rows = quality_rules.rule_ledger(documents(spark, texts, "failed")).orderBy("doc_id").collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(r[n] for n in names) for r in rows] == [brute_measures(t or "") for t in texts]


def test_ablation_counts_rows_that_one_rule_drops(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,)], "failed long")
    got = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in quality_rules.policy_ablation(ledger, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (2, 1)}
    assert ledger.where(quality_rules.passes("base")).count() == 1


def test_components_of_a_chain_with_repeated_and_null_links(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(3, 2), (2, 3), (5, 5), (None, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {r["node"]: r["component"] for r in found.collect()} == {**{i: 10 for i in range(11, 41)}, 3: 2}


def test_every_close_pair_of_fingerprints_is_linked(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.int64)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(12):
            prints.add(int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(1, 6), replace=False)))
    rows = list(enumerate(sorted(prints)))
    table = spark.createDataFrame(rows, "node long, fingerprint long")
    links = simhash.near_links(table, max_bits=4, slice_rows=5)
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    expected = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows[:i]:
            if (a ^ b).bit_count() <= 4 and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = {k: low if v == high else v for k, v in expected.items()}
    assert {i: found.get(i, i) for i, _ in rows} == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = documents(spark, [text, text.upper(), text + " ", None, "", "other words here"])
    kept = simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_or_lack_a_key_are_judged_by_their_text(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(200)) for c in "abc")
    rows = [(1, one), (2, one), (2, two), (2, two), (3, three), (3, "other words here"), (None, one), (None, "no key"), (None, "no key")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(1, one), (2, two), (3, three), (3, "other words here"), (None, "no key")]
    assert Counter(map(tuple, kept.collect())) == Counter(expected)


def test_fixed_patterns_and_learned_formats(spark):
    rng = np.random.default_rng(5)
    key = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))
    # Credentials made up for this test.
    labelled = [f"some words password={key(18)} and more 4111-1111-1111-{k:04d}" for k in range(300)]
    texts = [*labelled, "AKIA" + "Q7" * 8, "token=abc Secret: 'abcdef'", f"see {key(18)} now", "call 4111-1111-1111-9999", *ODD]
    docs = documents(spark, texts, "secrets")
    formats = credentials.fit_formats(docs)
    found = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in credentials.find_secrets(docs, formats).orderBy("doc_id").collect()]
    assert found[300:304] == [[("access", 0, 20)], [("assign", 10, 25)], [("learned", 4, 22)], []]
    assert not any(found[304:])
    clean = [r["text"] for r in credentials.redact_secrets(docs, formats).orderBy("doc_id").collect()]
    assert clean[302] == "see [SECRET] now" and clean[304:] == ODD


def test_automaton_prefers_its_own_format():
    automaton = infer_automaton([f"ID-{n:06d}" for n in range(0, 900_000, 1777)])
    assert automaton.log_likelihood("ID-123456") > automaton.log_likelihood("XY-123456") + 10


def test_fitted_rates_meet_the_targets(spark):
    rng = np.random.default_rng(1)
    shares = rng.dirichlet([0.4, 0.2, 0.1], 400)
    table = spark.createDataFrame([(i, int(n), s.tolist()) for i, (n, s) in enumerate(zip(rng.integers(0, 500, 400), shares))], "doc_id long, n_tokens long, domains array<double>")
    mixture = mixing.fit_mixture(table, ["a", "b", "c"], {"a": 0.4, "b": 0.4, "c": 0.2})
    rows = mixing.add_rates(table, mixture).collect()
    total = sum(np.array(r["domains"]) * r["n_tokens"] * r["rate"] for r in rows)
    assert np.allclose(total / total.sum(), [0.4, 0.4, 0.2], atol=0.01) and min(r["rate"] for r in rows) >= 0


def test_numbers_and_unspaced_scripts_count_as_tokens(spark):
    texts = {"12 345 6.7": 5, "Two words, 3 numbers": 5, "中文 текст 12": 4, "ภาษา": 4, "ß É ünï.": 4, "": 0}
    model = mixing.DomainModel(["a"], np.zeros(1), {})
    rows = mixing.add_domains(documents(spark, [*texts]), model).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [*texts.values()]


@pytest.mark.parametrize("present", [(20, 40, 40), (5, 90, 5)])
def test_targets_are_met_when_little_text_is_good(spark, present):
    rows = [(n, np.eye(3)[k].tolist()) for k, n in enumerate(present)]
    mixture = mixing.fit_mixture(spark.createDataFrame(rows, "n_tokens long, domains array<double>"), ["a", "b", "c"], {"a": 0.95, "b": 0.04, "c": 0.01})
    assert np.allclose(np.array(present) * mixture.rates(np.eye(3)), [95, 4, 1], atol=0.2) and not mixture.unmet


def test_no_document_of_a_whole_domain_is_left_out(spark):
    # Made-up texts, of which 99 in 100 are good.
    rows = [(i, "bad awful" if i % 100 == 0 else f"fine nice {'abcdefg'[i % 7]}", "bad" if i % 100 == 0 else "good") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    mixed = mixing.mix_documents(docs, docs.select("doc_id", F.col("kind").alias("domain")), "domain", {"good": 0.95, "bad": 0.05}, whole="good")
    assert mixed.where("kind = 'good'").select("doc_id").distinct().count() == 990


def test_targets_out_of_reach_are_reported(spark):
    rows = [(50, [0.6, 0.4]), (50, [0.3, 0.7])]
    mixture = mixing.fit_mixture(spark.createDataFrame(rows, "n_tokens long, domains array<double>"), ["a", "b"], {"a": 0.9, "b": 0.1})
    assert set(mixture.unmet) == {"a", "b"} and mixture.rates(np.array([[0.3, 0.7]]))[0] < 0.01


def test_plan_fills_sequences_without_gap_or_overlap(spark):
    rng = np.random.default_rng(2)
    rows = [(i, int(n)) for i, n in enumerate([*rng.integers(1, 65, 500), *[64] * 90, *[33] * 50])]
    packed = packing.pack_pieces(spark.createDataFrame(rows, "id long, length long"), capacity=64, group_rows=100).collect()
    assert sorted((r["id"], r["length"]) for r in packed) == rows
    free = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == free.get(r["sequence_id"], 0)
        free[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(free.values()) <= 64 and len(free) <= 1.1 * sum(n for _, n in rows) / 64


def test_shards_share_slots_evenly_and_move_little():
    names = [f"s{k}" for k in range(7)]
    before, after = sharding.fill_slots(names, 997), sharding.fill_slots(names[:-1], 997)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 6) < 0.25 * 997
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)


def test_every_row_gets_one_shard(spark):
    docs = documents(spark, [*ODD, *ODD], "shard")
    placed = sharding.assign_shards(docs, ["doc_id"], ["a", "b", "c"])
    assert placed.columns == docs.columns and placed.count() == len(ODD) * 2
    assert {r["shard"] for r in placed.collect()} <= {"a", "b", "c"}


def test_dialogue_is_rendered_for_each_speaker(spark):
    # A made-up dialogue with a repeated turn, a null text and a null role.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "?"), (2, None, "system", "x")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {r["speaker"]: r for r in rows}
    assert set(views) == {"ann", "bob", "unknown"} and len(rows) == 3
    ann = views["ann"]
    assert ann["text"].startswith("<|system|>\nBe kind<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\n<|end|>")
    assert [ann["text"][s["start"] : s["end"]] for s in ann["trained"]] == ["Hi<|end|>"]


def test_parts_of_a_long_dialogue_give_the_whole_for_each_speaker(spark):
    # Made-up dialogues: one with a silent part for each speaker and turns without a number, one without an id.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 4, "bob", "Yes"), (1, 5, "bob", "No"), (1, 9, "system", "Stop")]
    turns += [(1, None, "ann", str(n)) for n in range(5)] + [(None, 0, "ann", "a"), (None, 2, "bob", "b"), (None, None, "cat", "c")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.rotate_perspectives(table, part_turns=2).orderBy("part").collect()
    for conv, speakers in ((1, ["ann", "bob"]), (None, ["ann", "bob", "cat"])):
        assert sorted({r["speaker"] for r in rows if r["conv_id"] == conv}) == speakers
        said = [(role, text) for c, n, role, text in turns if c == conv and n is not None]
        ends = sorted((role, text) for c, n, role, text in turns if c == conv and n is None)
        for speaker in speakers:
            whole = "".join(r["text"] for r in rows if (r["conv_id"], r["speaker"]) == (conv, speaker))
            start = chat.render_as(said, speaker)[0]
            assert whole.startswith(start)
            assert sorted(whole[len(start) :].split("<|end|>\n")) == sorted(chat.render_as(ends, speaker)[0].split("<|end|>\n"))


def test_neighbours_match_brute_force_when_all_cells_are_visited(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 8)).round(1)
    points[10:20] = points[0]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [1.0])]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found = vector_index.nearest_neighbours(table, table.where("vec_id % 50 = 0"), share=1.0, slice_rows=70, query_rows=3).collect()
    for query in range(0, 300, 50):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        expected = [int(i) for i in np.lexsort((np.arange(300), far)) if i != query][:10]
        assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])] == expected
    assert vector_index.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_few_distinct_vectors_still_give_ten_neighbours(spark):
    rng = np.random.default_rng(4)
    for distinct in (12, 17, 23):
        points = rng.normal(size=(distinct, 64))
        rows = [(i, points[i % distinct].tolist()) for i in range(distinct)]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(7)
        found = vector_index.nearest_neighbours(table, table).groupBy("query_id").count().collect()
        assert [r["count"] for r in found] == [10] * distinct


def test_quality_rules_separate_held_out_texts(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["tree", "river", "stone", "cloud", "walks", "sings"], 30)) for _ in range(300)]
    texts = [t.upper() + "!!" if i % 3 == 0 else t for i, t in enumerate(texts)]
    docs = documents(spark, [*texts, *ODD], "quality_score")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).orderBy("doc_id").collect()
    assert all((r["quality_score"] > 0.5) == (i % 3 > 0) for i, r in enumerate(scored[:300]))
    assert all(0 <= r["quality_score"] <= 1 for r in scored)
    constant = quality.fit_quality(docs, labels.where("quality = 1"))
    assert quality.score_quality(docs, constant).where("quality_score > 0.9").count() == len(scored)
