"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)``, with ``sf_dir`` the folder of the
input tables, and works on all rows that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotframe.llm import credentials, jobs, language, mixing, packing, simhash
from spotframe.llm.rows import held_out
from spotframe.session import scratch_dir
from spotframe.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return language.keep_identified(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    clean = credentials.redact_secrets(docs, credentials.fit_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that good, low-quality and toxic text meet their shares.

    There are enough tokens in all to use good text at least once.
    """
    labels = jobs.label_domains(read_table(spark, sf_dir, "labels"))
    return mixing.mix_documents(docs, labels, "domain", jobs.DOMAIN_SHARES, whole="good")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document piece in a training sequence."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing and reading back each result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
