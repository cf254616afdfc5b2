"""The text operations applied to the ``documents`` table of a folder.

Each function takes a session and the folder and returns one row per
document, with every text read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstate.llm import bpe, chunks, language_model, lines, mixing, near_duplicates, pieces, quality, repeats, secrets


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(f"{root}/documents.parquet")
    return table.select(*columns) if columns else table


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, repeats counted."""
    sizes = mixing.measured(documents(spark, root, "doc_id", "source", "text"))
    taken = mixing.with_copies(sizes, mixing.plan_mix(sizes), F.col("hash"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each text, whether it fails the basic rules, and whether it passes all rules."""
    return quality.judged(documents(spark, root, "doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in each text: counts of the basic kinds, a digest of their spans, and all spans."""
    found = documents(spark, root, "doc_id", "text").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    base = [r.kind for r in secrets.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    of_base = F.filter("found", lambda s: s["kind"].isin(base))
    digest = F.sha2(secrets.span_list(of_base), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, base), digest, secrets.span_list(F.col("found")).alias("spans"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each text, with digests of its ids and of the bytes they decode to."""
    vocabulary = bpe.read_vocabulary()
    encoded = documents(spark, root, "doc_id", "text").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each text under the SentencePiece model, with digests of its ids and of the text they decode to."""
    model = pieces.read_model()
    encoded = documents(spark, root, "doc_id", "text").select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Each text without passages that occurred earlier, with the bytes removed."""
    cleaned = chunks.deduplicated(documents(spark, root, "doc_id", "text"))
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select("doc_id", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), "removed", "text")


def lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Each text without lines copied from earlier documents, with their number and sources."""
    cleaned = lines.deduplicated(documents(spark, root, "doc_id", "text"))
    n_removed = F.coalesce(F.size("copied.lines"), F.lit(0)).cast("bigint")
    return cleaned.select("doc_id", n_removed.alias("n_removed"), F.col("copied.sources").alias("copied_from"), "text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(documents(spark, root, "doc_id", "text"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each text that exact repeats of 100 bytes cover, and a digest of the rest."""
    cleaned = repeats.without_repeats(documents(spark, root, "doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of each text under a model learned from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = language_model.scored(documents(spark, root, "doc_id", "text"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
