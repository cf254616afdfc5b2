"""Payload fields that the typed projections do not read, or expect with another type.

Each payload is walked along the paths that a feed's projection reads. A value
off these paths, or of another type, is reported, and nothing beneath it is
looked at; so the walk is never deeper than the projection, whatever the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.functions import json as J

ANY_OBJECT, ANY_ARRAY = ("object",), ("array",)
TYPES = {"text": ("string",), "timestamp": ("string",), "long": ("string", "number"), "boolean": ("boolean",)}
STRAY = "array<struct<path: string, json_type: string, finding: string>>"


def expected(feed: schemas.Feed) -> dict:
    """What a feed's payload should hold: a dict for an object, a list of one for an array, else names of types."""
    item: dict = {}
    for field in feed.fields:
        *parents, name = field.path.removeprefix("$.").split(".")
        at = item
        for parent in parents:
            at = at.setdefault(parent, {})
        at[name] = TYPES.get(field.kind) or (ANY_ARRAY if name == "tags" else ANY_OBJECT)
    return {"etag": TYPES["text"], "kind": TYPES["text"], "items": [item]}


def _strays(value: Column, path: str, shape: dict | list | tuple) -> Column:
    """The reported values at and beneath ``path``."""
    kind = J.type_name(value)
    types = ANY_OBJECT if isinstance(shape, dict) else ANY_ARRAY if isinstance(shape, list) else shape
    beneath = F.array().cast(STRAY)
    if isinstance(shape, list):
        elements = F.try_variant_get(value, "$", "array<variant>")
        beneath = F.flatten(F.transform(elements, lambda v: _strays(v, f"{path}[]", shape[0])))
    elif isinstance(shape, dict):
        prefix = f"{path}." if path else ""
        known = [_strays(F.try_variant_get(value, f"$.{name}", "variant"), prefix + name, inner) for name, inner in shape.items()]
        names = [*shape, *([] if path else ["_pipeline_metadata"])]
        others = F.filter(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), lambda e: ~e["key"].isin(names))
        unread = F.transform(others, lambda e: _finding(F.concat(F.lit(prefix), e["key"]), J.type_name(e["value"]), "unread"))
        beneath = F.concat(F.filter(unread, lambda s: s["json_type"].isNotNull()), *known)
    return (
        F.when(kind.isNull(), F.array().cast(STRAY))
        .when(~kind.isin(*types), F.array(_finding(F.lit(path), kind, "type")))
        .otherwise(beneath)
    )


def _finding(path: Column, kind: Column, finding: str) -> Column:
    return F.struct(path.alias("path"), kind.alias("json_type"), F.lit(finding).alias("finding"))


def payload_drift(bronze: DataFrame, feed: schemas.Feed) -> DataFrame:
    """Per run, path and JSON type: how many values are ``unread`` or of an unexpected ``type``.

    A payload that is not valid JSON fails the job. JSON null counts as missing.
    """
    with J.repeated_keys_allowed(bronze.sparkSession):
        docs = bronze.select("ingestion_id", J.valid_document("raw_json", "ingestion_id", "region").alias("doc"))
    found = docs.select("ingestion_id", F.inline(_strays(F.col("doc"), "", expected(feed))))
    counts = found.groupBy("ingestion_id", "path", "json_type", "finding").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select(F.lit(feed.name).alias("feed"), "ingestion_id", "path", "json_type", "finding", "occurrences")
