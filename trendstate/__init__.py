"""Bronze-to-silver processing of trending-video API responses on Spark.

The package lands raw JSON responses in append-only bronze tables, replicates
them incrementally by high-water mark, flattens and types the nested payloads,
keeps the latest record per key and upserts the result into current-state
(silver) tables, in batch or with Structured Streaming, and keeps audit and
process ledgers for every run.

Layout:

* ``schemas``    table schemas and the two feed descriptions
* ``functions``  column expressions (strict JSON reads, stamping, text, time)
* ``sources``    table readers, workspace layout, stream sources
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      batch jobs (ingest, sync, silver merge, end-to-end refresh)
* ``streaming``  streaming jobs (change-stream merge, landed ingest, replica)
* ``queries``    one ``(spark, root) -> DataFrame`` function per report/job
"""

__all__ = ["schemas"]
