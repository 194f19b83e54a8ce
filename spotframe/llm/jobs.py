"""One job per text operator over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotframe.llm import (
    chat, credentials, language, mixing, packing, quality, quality_rules, sharding, simhash,
    subword_lm, token_alignment, vector_index,
)
from spotframe.llm.rows import held_out
from spotframe.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; the model learns from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return language.identify_language(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        (quality_rules.passes("base") & quality_rules.passes("v1")).alias("kept"),
        "failed",
    )


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``; each piece's ids are represented by their checksum."""
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of 256 training shards it belongs to."""
    shards = [f"shard-{k:03d}" for k in range(256)]
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), ["doc_id"], shards)


def chat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once per speaker, with the spans to train on."""
    return chat.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_index.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of their places, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = credentials.find_secrets(docs, credentials.fit_formats(docs)).select("doc_id", "secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


#: Domains told apart by the labels, and their wanted shares of all training tokens.
DOMAIN_SHARES = {"good": 0.95, "low_quality": 0.04, "toxic": 0.01}


def label_domains(labels: DataFrame) -> DataFrame:
    """Name each labelled document's domain; unlabelled ones have none."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that the domains' expected tokens meet their shares."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return mixing.document_rates(docs, label_domains(labels), "domain", DOMAIN_SHARES)


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    aligned = token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), *files, digest=True)
    return token_alignment.add_link_counts(aligned, *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def text_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; the model learns from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    learned = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER)
    scores = subword_lm.score_texts(docs.withColumn("learned", learned), pieces, "learned")
    return scores.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
