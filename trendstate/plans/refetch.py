"""Making failed fetches again and adding what is recovered to bronze.

Each round of calls covers only the fetches that still lack a JSON object. Its
outcomes are written before they are used, so no call is made twice for one
round however often its rows are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstate import schemas
from trendstate.functions import json as J
from trendstate.functions import text as Tx
from trendstate.functions import time as Tm
from trendstate.operators import ingest
from trendstate.plans.ingest import append_bronze
from trendstate.session import materialize
from trendstate.sources.fetch import Fetch, masked_call
from trendstate.sources.warehouse import Warehouse

REQUEST = ["run_ts", "feed", "region"]

# answer(requests, call number) -> ``status``, ``raw_json`` and ``error`` of the answered requests, beside their ``REQUEST`` columns.
Answer = Callable[[DataFrame, int], DataFrame]


def from_client(fetch: Fetch) -> Answer:
    """Answers from a live service, called on the executors once per request."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(at, feed, region, *masked_call(fetch, feed, region)) for at, feed, region in batch.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=schemas.LANDED.fieldNames())

    def answer(requests: DataFrame, number: int) -> DataFrame:
        spread = requests.select(*REQUEST).repartition(requests.sparkSession.sparkContext.defaultParallelism)
        return spread.mapInPandas(call, schemas.LANDED)

    return answer


def from_recorded(pages: DataFrame) -> Answer:
    """Answers read from a table of recorded ones: the first page of the request's ``attempt``."""

    def answer(requests: DataFrame, number: int) -> DataFrame:
        first = pages.where((F.col("page_token") == "") & (F.col("attempt") == number))
        return requests.select(*REQUEST).join(first.select(*schemas.LANDED.fieldNames()), REQUEST)

    return answer


def refetch_failed(
    spark: SparkSession, landed: DataFrame, answer: Answer, warehouse: Warehouse, load_id: str, most_calls: int = 2, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Calls again for every failed fetch of ``landed``, up to ``most_calls`` times, and reports each fetch.

    A fetch has failed if its status is not ``success`` or its body is not a
    JSON object. Recovered bodies are stamped with their original run and
    appended to bronze. The report has one row per landed fetch: new calls
    made, final status, items of the body held, and the last call's error with
    API keys masked.
    """
    outcomes = materialize(ingest.classify(landed.select(*schemas.LANDED.fieldNames())))
    count = F.when(F.col("ok"), J.item_count("_doc").cast("int")).alias("item_count")
    report = outcomes.where("ok").select(*REQUEST, F.lit(0).alias("calls"), "ok", count, F.lit(None).cast("string").alias("error"))
    pending = outcomes.where("not ok").select(*REQUEST)
    recovered = None
    for number in range(1, most_calls + 1):
        answered = ingest.classify(pending.join(answer(pending.distinct(), number), REQUEST, "left"))
        outcomes = materialize(answered)
        done = F.col("ok") if number < most_calls else F.lit(True)
        error = F.when(~F.col("ok"), Tx.mask_api_keys("error")).alias("error")
        report = report.unionByName(outcomes.where(done).select(*REQUEST, F.lit(number).alias("calls"), "ok", count, error))
        won = outcomes.where("ok")
        recovered = won if recovered is None else recovered.unionByName(won)
        pending = outcomes.where("not ok").select(*REQUEST)
    stamped = ingest.stamp(recovered)
    for feed in schemas.FEEDS.values():
        append_bronze(ingest.bronze_rows(stamped, feed, created_at=Tm.ntz(load_ts or Tm.now_utc())), warehouse.bronze(feed), load_id)
    status = F.when(F.col("ok"), "success").otherwise("failed").alias("status")
    return report.select(*REQUEST, "calls", status, "item_count", "error")
