"""Reading and locating tables.

A warehouse root is a folder holding one ``<name>.parquet`` per table, either a
single Parquet file or a folder of part files written by Spark. Jobs read their
inputs from one root and write their outputs under another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of table ``name`` under ``root``, optionally projected onto ``schema``."""
    df = spark.read.parquet(table_path(root, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream over a plain path treats it as a folder; the glob lets a
    table stored as one Parquet file stream like a folder of part files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None, glob: bool = True
) -> DataFrame:
    """Streaming read of a Parquet table; the first run sees the files already there.

    With ``glob`` the path is read through ``stream_glob``, which accepts both
    single-file tables and folders; a folder written by a streaming file sink
    is read with ``glob=False`` so its commit log is honoured. Partition
    folders are read as plain sub-folders: the columns a stream needs are in
    the files, and ``schema`` stays the whole schema whatever the layout.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(stream_glob(path) if glob else path)
    return df.select(*schema.fieldNames())
