"""Bronze with each payload stored as a parsed value.

Text payloads are parsed again by every report. Here both feeds are parsed once
at load and kept as Variant, so that ``operators.flatten`` reads paths only.
Both feeds are one table partitioned by ``feed`` and written by one job: a
payload that is not valid JSON fails the job, and nothing of it is kept.

A payload can be 100 KB and more, and Parquet is read in batches of rows that
never cross row groups. So bronze is read in small batches here, and the stored
row groups have few rows, which keeps every later reader's batches small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.functions import json as J
from trendstate.session import setting

ROWS_AT_ONCE = 128


def append_parsed(spark: SparkSession, path: str, trending: DataFrame, categories: DataFrame) -> None:
    """Appends the rows of both bronze tables, repeated ones included. Of a repeated key one value stays."""
    both = trending.withColumn("feed", F.lit(schemas.VIDEOS.name)).unionByName(
        categories.withColumn("feed", F.lit(schemas.CATEGORIES.name)), allowMissingColumns=True
    )
    with J.repeated_keys_allowed(spark), setting(spark, "spark.sql.parquet.columnarReaderBatchSize", str(ROWS_AT_ONCE)):
        valid = both.withColumn("raw_json", J.valid_document("raw_json", "ingestion_id", "region"))
        valid.write.mode("append").option("parquet.block.row.count.limit", ROWS_AT_ONCE).partitionBy("feed").parquet(path)


def read_parsed(spark: SparkSession, path: str, feed: schemas.Feed) -> DataFrame:
    """The stored rows of one feed, ``raw_json`` being a Variant."""
    return spark.read.parquet(path).where(F.col("feed") == feed.name).select(*feed.bronze_schema.fieldNames())


def as_text(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows, their payloads as compact JSON text with sorted keys."""
    columns = schemas.BRONZE_TRENDING.fieldNames()
    return spark.read.parquet(path).select("feed", *[F.to_json(c).alias(c) if c == "raw_json" else F.col(c) for c in columns])
