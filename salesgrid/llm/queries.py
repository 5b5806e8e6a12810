"""One function per corpus job; each takes ``(spark, folder)``, reads whole tables and returns a DataFrame.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm import license_scan, packing, passage_attention, personal_data, piece_codec, quality_rules, secret_scan, simhash, source_divergence, topk_search, toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether the rules keep it."""
    return quality_rules.score_quality(_table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learned from the labelled ones."""
    return passage_attention.score_quality_by_attention(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest and all spans."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def document_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth id."""
    return topk_search.nearest_by_inner_product(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(PACKING_TOKENIZER))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text."""
    model = piece_codec.read_model(spark, tokenizer_file(PIECE_MODEL))
    encoded = _table(spark, folder, "documents").select("doc_id", piece_codec.encode_and_check(F.col("text"), model).alias("e"))
    return encoded.select("doc_id", F.size("e.piece_ids").alias("n_pieces"), "e.restored", "e.piece_ids")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, with the nearest labelled examples as evidence."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's word use is from that of the others, and the terms that set it apart."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest and all spans."""
    return secret_scan.secret_report(_table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS))
