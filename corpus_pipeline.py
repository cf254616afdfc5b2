"""From raw documents to token ids: a pipeline over the ``documents`` table.

Each stage takes the session, the documents that its predecessor kept, and the
folder of the input tables. All but the last return the columns they were
given. ``run`` writes each stage's result as Parquet and reads it again, so a
lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstate.llm import bpe, lines, mixing, near_duplicates, quality
from trendstate.llm.common import WORD, packed, stored, text_of, unpacked


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects, those without words included.

    The verdicts are written before they filter: a filter on them would compute
    every measure again for each rule that uses it.
    """
    judged = quality.judged(packed(docs, "text")).select("_row", "kept")
    return unpacked(stored(judged, "verdicts").where("kept"), docs.columns)


def without_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes lines copied from earlier documents, and documents with nothing else."""
    cleaned = lines.deduplicated(packed(docs, "doc_id", "text"))
    left = cleaned.where(F.col("copied").isNull() | F.col("text").rlike(WORD))
    return unpacked(left, docs.columns, text=F.col("text"), n_chars=F.length("text").cast("bigint"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the first one in the table.

    Each row has a key of its own, so null and repeated ids do no harm. Texts
    without words belong to no group and stay; an empty table stays empty.
    """
    keyed = stored(packed(docs, F.monotonically_increasing_id().alias("doc_id")), "keyed")
    extra = near_duplicates.near_duplicates(keyed.select("doc_id", "_row.text")).where("not kept").select("doc_id")
    return unpacked(keyed.join(extra, "doc_id", "left_anti"), docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops and repeats documents so that each source contributes its share of words.

    Rows without a source are a source too, and a text without words adds nothing to any.
    """
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text; a null text has none."""
    vocabulary = bpe.read_vocabulary()
    encoded = docs.select("doc_id", "source", "text", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    intact = bpe.decode(F.col("ids"), vocabulary) == F.encode(text_of(), "utf-8")
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", intact.alias("intact"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_copied_lines),
    ("near-dedup", one_of_each_group),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
