"""All stages in a row, and the fingerprints that its copies are found by."""

import re

import corpus_pipeline
from spotframe.llm import simhash
from xxhash import xxh64_intdigest


def plain_fingerprint(text, shingle_words=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [" ".join(words[i : i + shingle_words]) for i in range(max(len(words) - shingle_words + 1, 1))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version():
    texts = ["", " \n", "One", "one two THREE", "a b c d", "É Ünï a B c D e F " * 9, "x " * 40000, "q\x1cr s\x85t u v w"]
    for text in texts:
        assert simhash.simhash(text, 4) % (1 << 64) == plain_fingerprint(text), text[:20]


def test_every_stage_works_on_what_the_one_before_kept(spark, small_tables_dir):
    docs = spark.read.parquet(f"{small_tables_dir}/documents.parquet")
    seen = [docs]
    for name, stage in corpus_pipeline.STAGES:
        seen.append(stage(spark, seen[-1], small_tables_dir).persist())
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "near_copies", "secrets", "mixing", "packing"]
    counts = [rows.count() for rows in seen]
    assert counts[0] >= counts[1] > counts[2] == counts[3] > 0
    assert all(rows.columns == docs.columns for rows in seen[:-1])
    kept = {row["doc_id"] for row in seen[-2].collect()}
    packed = seen[-1].groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert {row["doc_id"] for row in seen[-1].collect()} == kept and max(row[1] for row in packed) <= 4096
    whole = corpus_pipeline.run(spark, small_tables_dir)
    assert whole.columns == seen[-1].columns and whole.count() == counts[-1]
