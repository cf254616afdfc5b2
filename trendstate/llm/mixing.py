"""Mixing sources to target weights with hash-threshold histograms.

Each document has a fixed hash. A source's share of the mix is then a
threshold: documents hashed below it are taken. Thresholds come from
histograms of words by source and hash bucket. Only the bucket that holds a
source's budget boundary is split further, so no step sorts documents, and a
larger budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstate.llm.common import WORD, packed, stored, text_of, unpacked
from trendstate.operators.ranking import number_rows

HASH_BITS = 60
STEP_BITS = 12


def document_hash(doc_id: str = "doc_id", seed: int = 17) -> Column:
    """A hash below ``2 ** HASH_BITS`` that depends on the id only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 64 - HASH_BITS)


def measured(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """A stored table of id, source, size in words (null text: 0) and hash for every row."""
    return stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.regexp_count(text_of(text), F.lit(WORD)).cast("bigint").alias("size"),
            document_hash(doc_id).alias("hash"),
        ),
        "mix-sizes",
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """Source, its words and its target.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``share`` times all words by weight. No target passes ``epochs`` times its
    source's words; what that leaves over goes to the others by weight.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    ranked = number_rows(totals, [F.col("source").asc_nulls_last()])
    turn = (F.col("rank") - 1) % len(weights)
    rows = stored(
        ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("most", (epochs * F.col("source_size")).cast("double"))
        .drop("rank"),
        "mix-weights",
    )
    budget = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        # Words per unit of weight once the sources that are full at this level are set aside.
        is_full = F.col("most") <= level * F.col("weight")
        used, open_weight, n_full = rows.agg(
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)),
            F.count_if(is_full),
        ).first()
        if n_full == full or not open_weight:
            break
        full, level = n_full, (budget - used) / open_weight
    return rows.select("source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``rounds`` and ``below``: a document is taken ``rounds`` times, and once more if its hash is below ``below``."""
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("rounds") * F.col("source_size")
    state = targets.withColumn("rounds", rounds).withColumn("rest", rest)
    state = state.withColumns({"below": F.lit(0).cast("bigint"), "taken": F.lit(0).cast("bigint")})
    state = stored(state, "mix-thresholds")
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        left = HASH_BITS - bits
        inside = F.shiftright("hash", left + STEP_BITS) == F.shiftright("below", left + STEP_BITS)
        bound = state.select(F.col("source").alias("of"), "below", "rest", "taken")
        histogram = (
            sizes.where("size > 0")
            .join(bound, F.col("source").eqNullSafe(F.col("of")) & inside)
            .groupBy("of", "rest", "taken", F.shiftright("hash", left).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        )
        running = Window.partitionBy("of").orderBy("bucket")
        upto = histogram.withColumn("upto", F.col("taken") + F.sum("words").over(running))
        # The first bucket that reaches past what is wanted; a later step looks only inside it.
        edge = upto.where("upto > rest").groupBy("of").agg(F.min_by(F.struct("bucket", "upto", "words", "n"), "bucket").alias("edge"))
        state = stored(
            state.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source", "source_size", "target", "rounds", "rest",
                F.coalesce(F.shiftleft(F.col("edge.bucket"), left), F.col("below")).alias("below"),
                F.coalesce(F.col("edge.upto") - F.col("edge.words"), F.col("taken")).alias("taken"),
                F.col("edge.words").alias("edge_words"), F.col("edge.n").alias("edge_n"),
            ),
            "mix-thresholds",
        )
        if (state.agg(F.max("edge_n")).first()[0] or 0) <= 1:
            break
    # The boundary document (or documents of one hash) is taken when that ends nearer to the target.
    nearer = F.col("taken") + F.col("edge_words") - F.col("rest") < F.col("rest") - F.col("taken")
    closed = F.when(nearer, F.col("below") + F.lit(1 << left)).otherwise(F.col("below"))
    # Where whole rounds suffice, no document is taken once more, those without words included.
    closed = F.when(F.col("rest") > 0, closed).otherwise(0).cast("bigint")
    return stored(state.select("source", "source_size", "target", "rounds", closed.alias("below")), "mix-plan")


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: int = 2) -> DataFrame:
    """The mix of a ``measured`` table: one row per source with its target and thresholds."""
    return thresholds(sizes, source_targets(sizes, weights, share, epochs))


def with_copies(rows: DataFrame, plan: DataFrame, hash_value: Column, source: str = "source") -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``, the times the mix takes each row.

    The plan has a row per source. The planner broadcasts it when its files are
    small enough, and otherwise joins by source with skewed sources split.
    """
    p = plan.withColumnRenamed("source", "_mix_source")
    out = rows.drop("source_size", "target", "copies").join(p, F.col(source).eqNullSafe(F.col("_mix_source")), "left")
    copies = F.col("rounds") + (hash_value < F.col("below")).cast("int")
    return out.withColumn("copies", copies.cast("int")).drop("_mix_source", "rounds", "below")


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: int = 2) -> DataFrame:
    """The mixed corpus: rows of ``docs`` repeated as often as the mix takes them.

    Rows with a null source form a source of their own; rows with equal or null
    ids share a hash and are taken together; texts without words have size 0
    and follow their hash. An empty table gives an empty mix. All columns stay.
    """
    plan = plan_mix(measured(docs), weights, share, epochs)
    taken = with_copies(packed(docs, "source", document_hash().alias("_hash")), plan, F.col("_hash"))
    repeated = taken.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return unpacked(repeated, docs.columns)
