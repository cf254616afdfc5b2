"""Flatten responses into one typed row per listed item.

Each bronze row is parsed once into a Variant, unless it is stored as one; the response envelope
(``etag``, ``kind``, ``_pipeline_metadata.ingestion_timestamp``) and every
element of ``items`` with its position are read from it. A response with no
or missing items gives no rows; repeated bronze rows give repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstate import schemas
from trendstate.functions import json as J

ENVELOPE = ("search_etag", "response_type", "ingestion_time")


def explode_items(bronze: DataFrame, keep: tuple[str, ...] = ("ingestion_id", "region")) -> DataFrame:
    """``keep`` columns, the envelope, ``item_pos`` and the item as Variant."""
    parsed = isinstance(bronze.schema["raw_json"].dataType, T.VariantType)
    docs = bronze.select(*keep, "raw_json").select(*keep, (F.col("raw_json") if parsed else J.parse("raw_json")).alias("_doc"))
    exploded = docs.select(
        *keep,
        J.text("_doc", "$.etag").alias("search_etag"),
        J.text("_doc", "$.kind").alias("response_type"),
        J.strict_timestamp("_doc", "$._pipeline_metadata.ingestion_timestamp").alias("ingestion_time"),
        F.posexplode_outer(J.items("_doc")).alias("item_pos", "_item"),
    )
    return exploded.where(F.col("item_pos").isNotNull())


def typed_items(bronze: DataFrame, feed: schemas.Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per item: ``ingestion_id, region, item_pos``, the other state columns, then ``keep``.

    Item fields are read strictly (see ``functions.json.read``); the envelope
    and bronze columns are carried through.
    """
    extra = tuple(k for k in keep if k not in ("ingestion_id", "region"))
    ex = explode_items(bronze, ("ingestion_id", "region") + extra)
    fields = {f.name: J.read("_item", f.path, f.kind).alias(f.name) for f in feed.fields}
    rest = [fields.get(c, F.col(c)) for c in feed.columns if c not in ("ingestion_id", "region")]
    return ex.select("ingestion_id", "region", "item_pos", *rest, *extra)


def video_items(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trending responses -> 25 columns: the 24 video state columns plus ``item_pos``."""
    return typed_items(bronze, schemas.VIDEOS, keep)


def category_items(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Category responses -> 12 columns: the 11 category state columns plus ``item_pos``."""
    return typed_items(bronze, schemas.CATEGORIES, keep)
