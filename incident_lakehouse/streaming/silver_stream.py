"""Continuous Silver: incident records cleaned as they are appended to Bronze.

Each micro-batch is cleaned with the same rules as the full refresh and
written to a partition named after the batch id, overwritten on replay, so
the Silver table holds each input row exactly once after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans import silver
from ..plans.bronze import LOAD_COLUMN
from ..session import batch_name, prepare_session


def read_table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files, one file or a folder of them, as an append-only stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark takes a plain path for a folder, but a pattern for either; this one matches the path alone.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _write_silver_batch(batch: DataFrame, batch_id: int, silver_path: str) -> None:
    prepare_session(batch.sparkSession)
    cleaned = silver.silver_incidents(batch)
    cleaned.write.mode("overwrite").parquet(f"{silver_path.rstrip('/')}/{LOAD_COLUMN}={batch_name(batch.sparkSession, batch_id)}")


def start_silver_incidents(bronze_stream: DataFrame, silver_path: str, checkpoint_location: str,
                           available_now: bool = True) -> StreamingQuery:
    writer = (bronze_stream.writeStream
              .foreachBatch(lambda df, batch_id: _write_silver_batch(df, batch_id, silver_path))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.parquet(silver_path).drop(LOAD_COLUMN)

