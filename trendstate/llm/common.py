"""Helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstate.operators.ranking import number_rows
from trendstate.session import new_run_dir

# Words are maximal runs of characters other than the six ASCII blanks.
# ``bytes.split()`` without arguments cuts UTF-8 text at the same places.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once as Parquet to the shared folder and returns a frame reading it.

    Later steps re-read the files instead of recomputing, also after an
    executor is lost, and the planner knows their true size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_of(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def packed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` beside a struct ``_row`` of the whole row, so that added columns cannot clash with those of ``docs``."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *columns)


def unpacked(rows: DataFrame, names: list[str], **changed: Column) -> DataFrame:
    """The columns ``names`` of ``_row``, with those in ``changed`` replaced."""
    return rows.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in names])


OWN_ID = "_own_id"


def with_own_ids(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells its rows apart in the order of ``doc_id``; null ids stay null.

    That is ``doc_id`` itself unless an id repeats. Then the rows are numbered,
    those that share an id in the order of their texts' hashes, and stored.
    """
    ids = docs.select(F.col(doc_id).alias("id")).where("id is not null")
    if ids.groupBy("id").count().where("count > 1").isEmpty():
        return docs, doc_id
    known = F.col(doc_id).isNotNull()
    numbered = number_rows(docs.where(known), [F.col(doc_id), F.xxhash64(text)], 0, OWN_ID)
    return stored(numbered.unionByName(docs.where(~known), allowMissingColumns=True), "numbered"), OWN_ID
