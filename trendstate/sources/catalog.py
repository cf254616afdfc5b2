"""The warehouse as tables of a Spark catalog, with comments and a default commit time.

Tables are created only where they are absent and never altered or dropped.
Rows are inserted by column name, so a load may leave out ``created_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstate import schemas
from trendstate.operators.ingest import require

NOW = "convert_timezone('UTC', localtimestamp())"

TABLES = {
    schemas.TRENDING_TABLE: (schemas.BRONZE_TRENDING, "Responses of the trending feed, one row per run and region"),
    schemas.CATEGORY_TABLE: (schemas.BRONZE_CATEGORIES, "Responses of the category feed, one row per run and region"),
    "video_state": (schemas.VIDEO_STATE, "Newest known state of each trending video"),
    "category_state": (schemas.CATEGORY_STATE, "Newest known state of each video category"),
    "process_log": (schemas.PROCESS_LOG, "Calls of the merge jobs and their outcome"),
}
COMMENTS = {
    "ingestion_id": "Run that fetched the response",
    "region": "Region the response was fetched for",
    "ingestion_timestamp": "Start of the run, UTC",
    "raw_json": "Whole response body",
    "video_count": "Items in the response",
    "source": "Service that was asked",
    "created_at": "Commit time of the row, UTC",
    "song_id": "Id of the video",
    "category_id": "Id of the category",
    "search_etag": "Version tag of the response",
    "response_type": "Kind of the response",
    "ingestion_time": "Time stamped into the response by its run, UTC",
    "log_id": "Number of the call",
    "procedure_name": "Merge job that was called",
    "status": "State of the call",
    "rows_inserted": "Keys the merge added",
    "rows_updated": "Keys the merge overwrote",
    "error_message": "Why the call failed or was skipped",
    "started_at": "Start of the call, UTC",
    "completed_at": "End of the call, UTC",
}


def _column(field: T.StructField) -> str:
    default = f" DEFAULT {NOW}" if field.name == "created_at" else ""
    text = COMMENTS.get(field.name) or field.name.replace("_", " ").capitalize()
    return f"`{field.name}` {field.dataType.simpleString()}{default} COMMENT '{text}'"


def create_tables(spark: SparkSession, database: str) -> None:
    """Creates the bronze, current-state and log tables that ``database`` lacks."""
    for name, (schema, comment) in TABLES.items():
        columns = ", ".join(map(_column, schema))
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet COMMENT '{comment}'")


def insert(rows: DataFrame, database: str, table: str) -> None:
    """Inserts bronze rows by column name; columns left out take their default. A NULL in a required column fails the load."""
    names = ", ".join(f"`{c}`" for c in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO `{database}`.`{table}` ({names}) SELECT {names} FROM {{rows}}", rows=require(rows))


def column_report(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Per column of a table: position, whether it has a default, rows of the table, and rows where it is filled."""
    held = spark.table(f"`{database}`.`{table}`")
    filled = held.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(f.name).alias(f.name) for f in held.schema])
    columns = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(at).alias("column_pos"), F.lit("CURRENT_DEFAULT" in f.metadata).alias("has_default"),
            "row_count", F.col(f.name).alias("filled_rows"),
        )
        for at, f in enumerate(held.schema, 1)
    ]
    return filled.select(F.inline(F.array(*columns))).select(F.lit(table).alias("table_name"), "*")
