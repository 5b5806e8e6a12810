"""Rows without ids, ids in several rows, large ids and unusual column names."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesgrid.llm.packing import pack_documents, word_tokenizer
from salesgrid.llm.personal_data import mask_personal_data
from salesgrid.llm.piece_codec import PieceCodec
from salesgrid.llm.simhash import keep_one_of_each_group
from salesgrid.llm.topk_search import nearest_by_inner_product
from salesgrid.llm.toxicity import score_toxicity

LARGE = 2**60 + 1
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_of(seed: int) -> str:
    return " ".join(map(str, np.random.default_rng(seed).integers(0, 10**6, 60)))


def test_near_duplicates_keep_a_row_of_every_group(spark):
    rows = [(1, text_of(0)), (1, text_of(1)), (None, text_of(2)), (None, text_of(2)), (None, text_of(0)), (LARGE, text_of(3)), (3, None), (2, "")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit(0)).withColumn("a.b", F.lit(1))
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, text_of(0)), (1, text_of(1)), (None, text_of(2)), (LARGE, text_of(3)), (2, "")], key=str)


def test_search_leaves_out_rows_without_an_id(spark):
    rows = [(LARGE, [1.0, 0.0]), (None, [9.0, 9.0]), (4, [1.0, 1.0]), (4, [0.0, 1.0])]
    found = nearest_by_inner_product(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") == 4, k=5).collect()
    assert [tuple(r) for r in found] == [(4, 1, LARGE, 0)]


def test_packing_keeps_ids_and_control_characters(spark):
    text = "ab\x1ccd \x1f e\x85f g"
    documents = spark.createDataFrame([(LARGE, text), (None, "one"), (2, None)], "doc_id bigint, text string")
    lengths = {r.doc_id: r.length for r in pack_documents(documents, WORDS).collect()}
    ids = Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False).ids
    assert lengths == {LARGE: len(ids) + 1, None: 2, 2: 1}
    with open(WORDS, encoding="utf-8") as file:
        assert np.frombuffer(word_tokenizer(file.read()).encode(text), np.uint32).tolist() == ids


def test_masking_keeps_columns_of_any_name(spark):
    documents = spark.createDataFrame([(1, "write to jo@example.org", 2)], ["doc_id", "text", "a.b"])
    assert [tuple(r) for r in mask_personal_data(documents).collect()] == [(1, "write to [EMAIL]", 2)]


def test_toxicity_without_examples(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {(r.doc_id, r.score) for r in score_toxicity(documents, labels).collect()} == {(1, 0.0), (2, 0.0)}


def test_codec_refuses_other_vocabularies(monkeypatch):
    import sentencepiece

    class Unigram:
        """Stands in for a vocabulary whose scores are probabilities."""

        def __init__(self, model_proto): ...
        def get_piece_size(self): return 2
        def id_to_piece(self, i): return "ab"[i]
        def get_score(self, i): return -1.5
        is_byte = is_control = is_unknown = lambda self, i: False

    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", Unigram)
    with pytest.raises(ValueError, match="BPE"):
        PieceCodec(b"")
