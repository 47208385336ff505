"""The operators applied to whole tables: one function per job, ``(spark, data_dir)``.

``data_dir`` holds ``<table>.parquet`` for each table. Tokenizer files come from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import bpe, embeddings, filter_audit, lines, minhash, packing, pii, sharding, toxicity

SHARDS = 24


def vocabulary(name: str) -> bpe.Vocabulary:
    """A vocabulary file from the tokenizer folder."""
    return bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 1024 tokens."""
    return packing.pack_documents(spark, _table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents into 24 shards by jump consistent hashing."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS)


def encode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes all documents with the many-language byte-level vocabulary."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents that share 80 % of their distinct runs of four words."""
    return minhash.near_duplicates(spark, _table(spark, data_dir, "documents"), words=4, percent=80)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links embeddings of one label with a cosine of 0.98 or more."""
    return embeddings.near_vectors(spark, _table(spark, data_dir, "embeddings"), 0.98)


#: Documents scored this high count as toxic.
TOXIC_SCORE = 0.3


def _held_out() -> Column:
    """A quarter of all documents, whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learns from the labels of all documents that aren't held out."""
    known = labels.where(~_held_out()).select("doc_id", "toxic")
    return toxicity.learn_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents for toxicity and marks those whose labels were held out."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds personal data in all documents."""
    docs = _table(spark, data_dir, "documents")
    return pii.span_digests(pii.find_personal_data(docs, pii.learn_personal_data(docs)))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops lines that five or more documents share from all but one of them, and returns a
    digest of what is left of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    clean = lines.drop_lines(docs, lines.repeated_lines(docs))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def audit_text_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return filter_audit.audit_filters(filter_audit.text_failures(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")))
