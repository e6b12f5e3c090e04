"""Continuous ingest of landed API responses into the catalog tables.

Responses are read as a file stream in landing order. Each micro-batch parses its bodies
once and adds its valid responses to a table under the batch's number; nothing stored by
an earlier batch is rewritten, and replaying a batch after a failure writes the same rows
again. Readers pick, per path, the response that counts (latest valid fetch, ties by
request id), so a later fetch removes the records of the earlier one. Invalid responses go
to a quarantine table, also by batch.

The catalog tables are views over the counted responses (one explode per table).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenantmap.session import materialize
from tenantmap.sources import responses
from tenantmap.tables import CATALOG_TABLES, RESPONSES_SCHEMA

STORED_COLUMNS = ("path", "base", "endpoint", "workspace_id", "parent_id", "request_id", "fetched_at", "records", "valid")


def store_batch(batch: DataFrame, epoch: int, out_root: str) -> None:
    """Store one micro-batch of responses: valid ones parsed, the others in quarantine."""
    parsed = materialize(responses.parse_responses(batch))
    (responses.validate_responses(parsed).where(F.col("verdict").isin("http_error", "malformed"))
     .write.mode("overwrite").parquet(os.path.join(out_root, "quarantine", f"epoch={epoch}")))
    (parsed.where("valid").select(*STORED_COLUMNS)
     .write.mode("overwrite").parquet(os.path.join(out_root, "valid", f"epoch={epoch}")))


def _stored(spark: SparkSession, out_root: str) -> DataFrame:
    """All valid responses stored so far; none before the first batch."""
    stored = responses.parse_responses(spark.createDataFrame([], RESPONSES_SCHEMA)).select(*STORED_COLUMNS)
    try:
        stored = spark.read.schema(stored.schema).parquet(os.path.join(out_root, "valid"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return stored


def stream_ingest_responses(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                            files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of response files landing in ``landing`` (Parquet)."""
    source = (spark.readStream.schema(RESPONSES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = (source.writeStream
              .foreachBatch(lambda df, epoch: store_batch(df, epoch, out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_table(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """One catalog table as it stands after the ingest so far."""
    return responses.scan_entity(responses.counted_responses(_stored(spark, out_root)), table)


def ingest_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Per catalog table: rows now in it and paths (query string included) loaded."""
    # Finding the response that counts shuffles all of them, so only their number of records goes along.
    sizes = _stored(spark, out_root).select("path", "base", "endpoint", "request_id", "fetched_at", "valid", F.size("records").alias("n_records"))
    counted = materialize(responses.counted_responses(sizes).select("path", "endpoint", "n_records"))
    out = None
    for table in CATALOG_TABLES:
        mine = counted.where(F.col("endpoint").isin(*responses.endpoints_of(table)))
        row = mine.agg(F.lit(table).alias("table_name"),
                       F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("rows_written"),
                       F.count_distinct("path").cast("bigint").alias("paths_loaded"))
        out = row if out is None else out.unionByName(row)
    return out
