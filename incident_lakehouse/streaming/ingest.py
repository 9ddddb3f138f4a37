"""Continuous, all-or-nothing loading of announced CSV files into Bronze.

A stream of storage notices drives the load.  Each micro-batch:

1. decodes the notices and keeps one per ``message_id``; ids already in the
   ingestion log from an earlier batch are skipped, so a redelivered notice is
   processed once;
2. joins the object names to the landing area and checks each file
   (:mod:`incident_lakehouse.streaming.landing`);
3. appends the records of every valid file, once per notice naming it, to its
   Bronze table, binding columns by position;
4. appends one log row per notice: ``SUCCESS`` with the row count, or
   ``FAILED`` with 0 rows and the reason.  Failures never stop the stream.

:func:`backfill` loads the files that no notice ever announced in the same way,
binding columns by the names in their headers.

Every batch is a partition of the Bronze tables and of the log, and replaces
itself when it reruns after a failure.  The log is written last: a message
counts as processed only once its rows are stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.cleaning import empty_as_null, parse_timestamp
from ..plans.bronze import LOAD_COLUMN
from ..plans.publish import BRONZE, Warehouse
from ..schemas import FEED_COLUMNS, FEED_TIME_COLUMNS, FEEDS, INGESTION_LOG_SCHEMA, bronze_schema
from ..session import batch_name, materialize, prepare_session
from ..sources.notices import decode_notices, target_table
from .landing import bind_by_header, file_outcomes, flag_bad, landed_records

LOG = "ingestion_log"
STREAM = "stream_ingest_files"
BACKFILL = "landing_backfill"
MAX_ERROR = 1000


@dataclass(frozen=True)
class IngestionTarget:
    """Where files come from and where their rows go.

    ``files`` gives the landing area as it is now, as rows of ``path`` and
    ``content``; it is called again for each batch, so that later files are
    seen.  ``landing_root`` is the name of the area in the log.
    """

    files: Callable[[], DataFrame]
    landing_root: str
    warehouse: Warehouse

    def open(self) -> None:
        """Create the Bronze tables and the log where they are missing."""
        for feed in FEEDS:
            self.warehouse.open_table(BRONZE, feed, bronze_schema(feed), LOAD_COLUMN)
        self.warehouse.open_table(BRONZE, LOG, INGESTION_LOG_SCHEMA, LOAD_COLUMN)


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """A Bronze table, or the ingestion log, by name."""
    return spark.table(f"{BRONZE}.{table}").drop(LOAD_COLUMN)


def bronze_rows(records: DataFrame, feed: str) -> DataFrame:
    """Data records as rows of the feed's Bronze table: text kept (empty as NULL), times parsed."""
    columns, times = FEED_COLUMNS[feed], set(FEED_TIME_COLUMNS[feed])
    named = records.where((F.col("target_table") == feed) & (F.col("position") > 0)).select(
        *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])
    return named.select(*[(parse_timestamp(c) if c in times else empty_as_null(c)).alias(c) for c in columns])


def store_load(target: IngestionTarget, records: DataFrame, log: DataFrame, load: str) -> None:
    """Write the records of good files to Bronze, then the log rows."""
    for feed in FEEDS:
        target.warehouse.write_load(bronze_rows(records, feed), BRONZE, feed, LOAD_COLUMN, load)
    target.warehouse.write_load(log, BRONZE, LOG, LOAD_COLUMN, load)


def log_rows(outcomes: DataFrame, target: IngestionTarget, pipeline: str, run: str, reason: Column) -> DataFrame:
    """Outcomes of files as rows of the ingestion log; those with a ``reason`` have failed."""
    ok = reason.isNull()
    values = {
        "log_id": F.expr("uuid()"),
        "bucket_name": F.lit(target.landing_root),
        "rows_loaded": F.when(ok, F.col("data_rows")).otherwise(0),
        "status": F.when(ok, "SUCCESS").otherwise("FAILED"),
        "error_message": F.substring(reason, 1, MAX_ERROR),
        "pipeline": F.lit(pipeline),
        "run_id": F.lit(run),
        "step": F.lit("load_file_to_bronze"),
        "loaded_at": F.current_timestamp(),
    }
    return outcomes.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                             for f in INGESTION_LOG_SCHEMA.fields])


def _rejected() -> Column:
    return F.when(F.col("target_table").isNull(), F.concat(F.lit("object name matches no feed: "), "file_name")).when(
        F.col("status") != "SUCCESS",
        F.format_string("file rejected: %d of %d data rows do not match the %s layout",
                        "bad_rows", "data_rows", "target_table"))


def process_batch(spark: SparkSession, notices: DataFrame, batch_id: int, target: IngestionTarget) -> None:
    """Load one micro-batch of notices; see the module docstring."""
    prepare_session(spark)
    load = batch_name(spark, batch_id)
    earlier = spark.table(f"{BRONZE}.{LOG}").where(F.col(LOAD_COLUMN) != load).select("message_id")
    messages = (decode_notices(notices).groupBy("message_id")
                .agg(F.min("file_name").alias("file_name"), F.min("error").alias("error"))
                .join(earlier, "message_id", "left_anti"))
    messages = messages.withColumn("target_table", target_table(F.col("file_name"))).persist(StorageLevel.MEMORY_AND_DISK)
    # One copy of a file for each message that names it.
    named = messages.where("target_table is not null").select("message_id", F.col("file_name").alias("path"))
    files = target.files().select("path", "content").join(named, "path")
    records = flag_bad(landed_records(files)).persist(StorageLevel.MEMORY_AND_DISK)
    outcomes = file_outcomes(records, "message_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = outcomes.where(F.col("status") == "SUCCESS").select("message_id")
        reason = (
            F.when(F.col("error").isNotNull(), F.concat(F.lit("notice has no usable object name: "), "error"))
            .when(F.col("target_table").isNotNull() & F.col("status").isNull(),
                  F.concat(F.lit("object not found in landing area: "), "file_name"))
            .otherwise(_rejected()))
        log = messages.join(outcomes.drop("path", "target_table"), "message_id", "left")
        store_load(target, records.join(good, "message_id", "left_semi"),
               log_rows(log, target, STREAM, str(batch_id), reason), load)
    finally:
        for cached in (outcomes, records, messages):
            cached.unpersist()


def start_ingestion(
    notices: DataFrame,
    target: IngestionTarget,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str = "60 seconds",
) -> StreamingQuery:
    """Start the ingestion query over a streaming DataFrame of notices."""
    spark = notices.sparkSession
    target.open()
    writer = (notices.writeStream
              .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, target))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def backfill(notices: DataFrame, target: IngestionTarget) -> DataFrame:
    """Load the landed files that no notice announces; one row per landed file.

    A file is loaded whole or not at all: its header must name each column of
    its feed once, in any order, and no record may be bad.  Files that an
    earlier backfill loaded keep that outcome and aren't loaded again; failed
    ones are tried anew.
    """
    spark = notices.sparkSession
    prepare_session(spark)
    target.open()
    log = spark.table(f"{BRONZE}.{LOG}").where(F.col("pipeline") == BACKFILL)
    # The log closes a run, so a run that broke off is repeated under its own name.
    run = f"backfill-{log.select('run_id').distinct().count():06d}"
    done = materialize(log.where(F.col("status") == "SUCCESS").select(
        F.col("file_name").alias("path"), "target_table", "status", "rows_loaded"), "backfilled")
    announced = decode_notices(notices).select(F.col("file_name").alias("path")).where("path is not null").distinct()
    files = target.files().select("path", "content")
    waiting = files.join(announced, "path", "left_anti").join(done, "path", "left_anti")
    records = flag_bad(bind_by_header(landed_records(waiting))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outcomes = materialize(file_outcomes(records, "header_fits").withColumn(
            "status", F.when(F.col("header_fits"), F.col("status")).otherwise("FAILED")), "backfill")
        good = outcomes.where(F.col("status") == "SUCCESS").select("path")
        wrong_header = F.when(F.col("target_table").isNotNull() & ~F.col("header_fits"),
                              F.concat(F.lit("header does not name the columns of "), "target_table"))
        store_load(target, records.join(good, "path", "left_semi"),
               log_rows(outcomes.withColumns({"file_name": F.col("path"), "message_id": F.lit(None)}),
                         target, BACKFILL, run, F.coalesce(wrong_header, _rejected())), run)
    finally:
        records.unpersist()
    loaded = outcomes.select("path", "target_table", "status",
                             F.when(F.col("status") == "SUCCESS", F.col("data_rows")).otherwise(0).alias("rows_loaded"))
    left = files.select("path").join(announced, "path", "left_semi").select(
        "path", target_table(F.col("path")).alias("target_table"), F.lit("ANNOUNCED").alias("status"),
        F.lit(0).cast("long").alias("rows_loaded"))
    # A file that was backfilled and announced later belongs to the stream.
    return reduce(DataFrame.unionByName, [left, loaded, done.join(announced, "path", "left_anti")]).select(
        "path", "target_table", (F.col("status") == "ANNOUNCED").alias("announced"), "status", "rows_loaded")


def read_ingestion_log(spark: SparkSession) -> DataFrame:
    """The outcomes of all notices, by the log's published columns."""
    return read_bronze(spark, LOG).where(F.col("pipeline") == STREAM).drop("pipeline", "run_id", "step")


def ingestion_summary(log: DataFrame) -> DataFrame:
    """Outcomes per target table and status: notices, distinct files, rows loaded."""
    return log.groupBy("target_table", "status").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct("file_name").alias("distinct_files"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
    )


def reconcile(files: DataFrame) -> DataFrame:
    """Compare each Bronze table with what the ingestion log says was loaded into it.

    The rows expected are the records of each logged file, once per successful
    log row.  Equal rows are counted on either side, so that a lost row and a
    doubled one both show, even when the totals agree.  Rows of a bulk load are
    surplus here, since no log row covers them.
    """
    spark = files.sparkSession
    log = read_bronze(spark, LOG).where(F.col("status") == "SUCCESS")
    loads = log.select(F.col("file_name").alias("path"), (F.col("pipeline") == BACKFILL).alias("_by_header"))
    records = landed_records(files.select("path", "content").join(loads, "path"))
    records = bind_by_header(records.withColumn("_as_read", F.col("fields"))).withColumn(
        "fields", F.when(F.col("_by_header"), F.col("fields")).otherwise(F.col("_as_read")))
    parts = []
    for feed in FEEDS:
        columns = FEED_COLUMNS[feed]
        sides = bronze_rows(records, feed).withColumns({"_want": F.lit(1), "_have": F.lit(0)}).unionByName(
            read_bronze(spark, feed).withColumns({"_want": F.lit(0), "_have": F.lit(1)}))
        alike = sides.groupBy(*columns).agg(F.sum("_want").alias("_want"), F.sum("_have").alias("_have"))
        rows = alike.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in {
            "rows_stored": F.col("_have"),
            "missing_rows": F.greatest(F.col("_want") - F.col("_have"), F.lit(0)),
            "surplus_rows": F.greatest(F.col("_have") - F.col("_want"), F.lit(0)),
        }.items()])
        logged = log.where(F.col("target_table") == feed).agg(
            F.count(F.lit(1)).alias("loads"), F.coalesce(F.sum("rows_loaded"), F.lit(0)).alias("rows_logged"))
        # Both sides are totals, one row each.
        parts.append(logged.withColumn("target_table", F.lit(feed)).join(
            rows.withColumn("target_table", F.lit(feed)), "target_table"))
    return reduce(DataFrame.unionByName, parts)
