"""Fetching API responses into landed outcomes.

The request table has one row per feed and region. Responses are fetched on
the executors by a caller-supplied function (which holds the client and its
credentials), one call per request row, and the outcomes are written once to
the landed table, so later steps never repeat a fetch. Responses saved as
files, one JSON document per file named ``<region>.json``, can be landed the
same way without a client.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.functions import text as Tx
from trendstate.functions import time as Tm

# Default region list of a run.
DEFAULT_REGIONS = "US,GB,CA,DE,FR,IN,JP,KR,MX,RU"
FEED_NAMES = (schemas.VIDEOS.name, schemas.CATEGORIES.name)

# fetch(feed, region) -> response body text; raising marks the outcome failed.
Fetch = Callable[[str, str], str]

_KEY = re.compile(r"key=[^&\s]*")


def region_requests(spark: SparkSession, regions: str = DEFAULT_REGIONS, feeds=FEED_NAMES) -> DataFrame:
    """One request per feed and region; regions trimmed, upper-cased, empty and repeated ones dropped."""
    rows = [(feed, region) for feed in feeds for region in Tx.name_list(regions, upper=True)]
    return spark.createDataFrame(rows, "feed string, region string")


def masked_call(fetch: Fetch, feed: str, region: str) -> tuple[str, str | None, str | None]:
    """Status, body and error of one call; API keys in the error are masked."""
    try:
        return "success", fetch(feed, region), None
    except Exception as e:
        return "failed", None, _KEY.sub("key=***", str(e))


def fetch_outcomes(requests: DataFrame, fetch: Fetch, run_ts: dt.datetime) -> DataFrame:
    """Calls ``fetch`` once per request on the executors; rows follow the landed schema.

    Errors become ``failed`` outcomes whose text has API keys masked.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(run_ts, feed, region, *masked_call(fetch, feed, region)) for feed, region in zip(batch["feed"], batch["region"])]
            yield pd.DataFrame(out, columns=schemas.LANDED.fieldNames())

    spread = requests.repartition(requests.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(call, schemas.LANDED)


def land(outcomes: DataFrame, landed_path: str) -> None:
    """Appends fetch outcomes to the landed table, partitioned by run."""
    outcomes.withColumn("run_date", F.to_date("run_ts")).write.mode("append").partitionBy("run_date").parquet(landed_path)


def response_files(spark: SparkSession, path: str, feed: str, run_ts: dt.datetime) -> DataFrame:
    """Saved responses, one JSON document per ``<region>.json`` file, as successful outcomes."""
    files = spark.read.text(path, wholetext=True).select(F.col("value").alias("raw_json"), F.input_file_name().alias("_f"))
    region = F.upper(F.regexp_extract("_f", r"([^/]+)\.json$", 1))
    return files.select(
        Tm.ntz(run_ts).alias("run_ts"),
        F.lit(feed).alias("feed"),
        region.alias("region"),
        F.lit("success").alias("status"),
        "raw_json",
        F.lit(None).cast("string").alias("error"),
    )
