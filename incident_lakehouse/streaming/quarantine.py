"""Bad records of landed files, kept until their sender has mended the file.

A file with a bad record is never loaded, so its sender must learn which records
are bad, and why.  :func:`review_landed` reads each file of the landing area
whose content it hasn't seen before.  It stores the faults found, by record and
column, and loads a file that was faulty before and is sound now.

All that one review finds is one addition to the table ``file_reviews``: a row
for each file, and one for each fault.  A file's newest review is the one that
holds, so a mended file's faults are closed by the review that finds it sound.
``cyber_bronze.bad_records`` shows all faults and whether they are ``open``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.bronze import LOAD_COLUMN
from ..plans.publish import BRONZE, VERSION, Warehouse
from ..session import materialize, prepare_session
from ..sources.notices import target_table
from .ingest import LOG, IngestionTarget, log_rows, store_load
from .landing import file_outcomes, landed_records, list_faults

REVIEWS = "file_reviews"
BAD_RECORDS = "bad_records"
REPLAY = "quarantine_replay"

_FILE = "landing_root string, path string, target_table string, content_key bigint, reviewed_at timestamp"
_FAULT = "record_number bigint, fault string, column_name string, fields array<string>"


def _last_reviews(target: IngestionTarget) -> DataFrame:
    """The newest review of each file: its content, time and whether the file was ``faulty``."""
    reviews = target.warehouse.additions(BRONZE, REVIEWS)
    if reviews is None:
        reviews = target.warehouse.spark.createDataFrame([], f"{_FILE}, {_FAULT}, {VERSION} int")
    last = F.max(F.struct(VERSION, F.col("fault").isNotNull().alias("faulty"), "content_key", "reviewed_at")).alias("last")
    return reviews.where(F.col("landing_root") == target.landing_root).groupBy("path").agg(last).select(
        "path", "last.faulty", F.col("last.content_key").alias("known_key"), "last.reviewed_at")


def _changed_files(target: IngestionTarget, files: DataFrame, load: str) -> DataFrame:
    """Files with content that no review has seen, and whether they must be loaded if they are sound (``replay``).

    A faulty file needs no replay if a notice of the mended one has loaded it since.
    """
    log = target.warehouse.spark.table(f"{BRONZE}.{LOG}").where(
        (F.col("status") == "SUCCESS") & (F.col("bucket_name") == target.landing_root) & (F.col(LOAD_COLUMN) != load))
    loaded = log.groupBy(F.col("file_name").alias("path")).agg(F.max("loaded_at").alias("loaded_at"))
    changed = (files.select("path", "content_key").join(_last_reviews(target), "path", "left")
               .where(~F.col("content_key").eqNullSafe(F.col("known_key"))).join(loaded, "path", "left"))
    since = F.coalesce(F.col("loaded_at") > F.col("reviewed_at"), F.lit(False))
    return changed.select("path", (F.coalesce("faulty", F.lit(False)) & ~since).alias("replay"))


def review_landed(target: IngestionTarget) -> None:
    """Quarantine the bad records of new and changed files; load mended files once, whole.

    Files of no feed are left out.  A review that breaks off is repeated by the
    next one: the mended files' load has the same name and replaces itself, and
    the review counts only once it is written.  Columns are bound by position,
    as for announced files.  A notice of a mended file that comes after the
    replay loads the file again, as any further notice of a loaded file does.
    """
    warehouse, spark = target.warehouse, target.warehouse.spark
    prepare_session(spark)
    target.open()
    earlier = len(warehouse.versions(BRONZE, REVIEWS))
    load = f"mended-{earlier:06d}"
    files = target.files().where(target_table(F.col("path")).isNotNull()).select(
        "path", "content", F.xxhash64("content").alias("content_key"))
    changed = materialize(_changed_files(target, files, load), "changed_files")
    if earlier and changed.isEmpty():
        _name_tables(warehouse)
        return
    records = list_faults(landed_records(files.join(changed, "path"))).withColumn(
        "bad", F.size("faults") > 0).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outcomes = materialize(file_outcomes(records, "content_key", "replay"), "file_reviews")
        if earlier:
            mended = outcomes.where("replay AND status = 'SUCCESS'")
            sound = F.lit(None).cast("string")
            store_load(target, records.join(mended.select("path"), "path", "left_semi"),
                       log_rows(mended.withColumns({"file_name": F.col("path"), "message_id": F.lit(None)}), target, REPLAY, load, sound), load)
        faults = records.where("position > 0").select(
            "path", "target_table", "content_key", F.col("position").cast("long").alias("record_number"), "fields", F.inline("faults"))
        found = outcomes.select("path", "target_table", "content_key").unionByName(faults, allowMissingColumns=True)
        given = {"landing_root": F.lit(target.landing_root), "reviewed_at": F.current_timestamp()}
        columns = [c.split()[0] for c in f"{_FILE}, {_FAULT}".split(", ")]
        warehouse.add(found.withColumns(given).select(*columns), BRONZE, REVIEWS)
    finally:
        records.unpersist()
    _name_tables(warehouse)


def _name_tables(warehouse: Warehouse) -> None:
    warehouse.name_additions(BRONZE, REVIEWS)
    warehouse.spark.sql(f"""
        CREATE OR REPLACE VIEW {BRONZE}.{BAD_RECORDS} AS
        SELECT landing_root, path, target_table, record_number, fault, column_name, fields, reviewed_at, {VERSION} = newest AS open
        FROM {BRONZE}.{REVIEWS}
        JOIN (SELECT landing_root, path, max({VERSION}) AS newest FROM {BRONZE}.{REVIEWS} GROUP BY landing_root, path)
        USING (landing_root, path)
        WHERE fault IS NOT NULL""")


def open_faults(target: IngestionTarget) -> DataFrame:
    """The faults that keep files of this landing area from being loaded, by record and column."""
    faults = target.warehouse.spark.table(f"{BRONZE}.{BAD_RECORDS}")
    return faults.where((F.col("landing_root") == target.landing_root) & F.col("open")).select(
        "path", "target_table", "record_number", "fault", "column_name", "fields")
