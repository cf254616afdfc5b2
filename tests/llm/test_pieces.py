"""SentencePiece encoding against the library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, by_id, documents
from trendstate.llm import pieces


@pytest.fixture(scope="module")
def library():
    sentencepiece = pytest.importorskip("sentencepiece")
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_match_the_library(spark, library):
    odd = {60: "I've  <s>▁ <0x0A>\x00\x1c!\x85 x", 61: "la" * 700 + " z\n\n\n y", 62: " " * 300 + "the  end ", 63: "混合 abc�"}
    docs, texts = documents(spark, odd)
    model = pieces.read_model()
    coded = docs.select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    for i, r in by_id(coded.withColumn("back", pieces.decode(F.col("ids"), model))).items():
        assert r.ids == library.encode(texts[i]) and r.back == library.decode(r.ids) == texts[i].replace("▁", " ")


def test_merge_order_matches_the_library_on_random_words(library):
    rng, codec = random.Random(1), pieces.Codec(pieces.read_model())
    alphabets = ("ab", "abc ", "the an", " \n", "xyzw=+/0123456789ABCDEF", "lao ")
    texts = ["".join(rng.choices(a, k=rng.randint(1, 60))) for a in alphabets for _ in range(500)]
    assert [ids.tolist() for ids in codec.encode(texts)] == [library.encode(t) for t in texts]


def test_known_words_are_forgotten_when_they_take_too_much_memory(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_BYTES", 1000)
    codec = pieces.Codec(pieces.read_model())
    texts = [f"word{i} other{i}" for i in range(50)]
    first = [codec.encode([t])[0].tolist() for t in texts]
    assert len(codec.words) < 20 and first == [codec.encode([t])[0].tolist() for t in texts]


def test_null_arrays_and_empty_tables(spark):
    model = pieces.read_model()
    rows = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r[0] for r in rows.select(pieces.decode(F.col("ids"), model)).collect()] == ["", ""]
    assert spark.createDataFrame([], SCHEMA).select(pieces.encode(F.col("text"), model)).count() == 0
    assert pieces.Codec(model).decode(np.array([], np.int32), np.array([0, 0])) == [""]


def test_punctuation_does_not_make_new_words(library):
    text = 'tree tree, tree. (tree) "tree" tree2 tree; trée tree!?  tree'
    codec = pieces.Codec(pieces.read_model())
    assert codec.encode([text])[0].tolist() == library.encode(text)
    assert sum("tree" in word for word in codec.words) == 3  # after no blank, one and two
