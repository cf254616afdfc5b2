"""The stages of the corpus pipeline on small texts with odd cases."""

from __future__ import annotations

import os
import random
import re
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.rows import SCHEMA, documents, prose
from trendstate.llm import near_duplicates


def test_each_stage_keeps_columns_and_clean_documents(spark):
    near = prose(30, 200)
    docs, texts = documents(spark, {30: near, 31: near.replace(" to ", " ta ", 1) + " end", 32: "$$ ## " * 80})
    good = pipeline.good_documents(spark, docs, "")
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == {None, 1, 2, 3, 4, 5, 12, 30, 31}
    lines = pipeline.without_copied_lines(spark, good, "")
    left = {r.doc_id: r for r in lines.collect()}
    assert lines.columns == docs.columns and 2 not in left and left[1].text == texts[1] and left[5].n_chars == len(left[5].text) < len(texts[5])
    single = pipeline.one_of_each_group(spark, good, "")
    ids = {r.doc_id for r in single.collect()}
    assert single.columns == docs.columns and {4, 5, 12, None} <= ids and len(ids & {1, 2}) == 1 and len(ids & {30, 31}) == 1
    mixed = pipeline.source_mix(spark, single, "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= ids
    coded = pipeline.token_ids(spark, docs, "").collect()
    assert len(coded) == len(texts) and all(r.intact and r.n_tokens == len(r.ids) and (r.n_tokens > 0) == bool(texts[r.doc_id]) for r in coded)


def test_near_duplicates_with_repeated_ids_do_not_take_clean_texts_along(spark):
    rows = [(1, prose(1, 100)), (2, prose(1, 100)), (2, prose(2, 100)), (None, prose(3, 100)), (None, prose(3, 100))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted({text for _, text in rows})
    assert near_duplicates.near_duplicates(docs).count() == 5


def test_quality_measures_are_computed_once(spark):
    docs, _ = documents(spark)
    plans = []
    stored = pipeline.stored
    pipeline.stored = lambda df, label: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), stored(df, label))[1]
    try:
        pipeline.good_documents(spark, docs, "").count()
    finally:
        pipeline.stored = stored
    assert len(re.findall("xxhash64", plans[0])) == 1


def test_near_duplicates_store_texts_once(spark, monkeypatch):
    rng, sizes, stored = random.Random(1), {}, pipeline.stored

    def measured(df, label):
        out = stored(df, label)
        sizes[label] = sum(os.path.getsize(unquote(urlparse(f).path)) for f in out.inputFiles())
        return out

    monkeypatch.setattr(pipeline, "stored", measured)
    monkeypatch.setattr(near_duplicates, "stored", measured)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(1500)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    assert pipeline.one_of_each_group(spark, docs, "").count() == 100
    assert sum(sizes.values()) < 1.3 * sum(map(len, texts)), sizes


def test_empty_tables_pass_every_stage(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
    assert docs.select(F.count("doc_id")).first()[0] == 0
