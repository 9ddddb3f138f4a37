"""Bronze: full reloads of the CSV feeds.

A bulk load reads a whole feed file set with its header row (quoted fields may
span lines), keeps every field's text exactly (an empty field is NULL; tokens
such as ``NA`` or ``null`` stay text), parses the record times, repairs
mis-decoded attack chains and replaces the Bronze table.  Columns bind by their
names in the header.  A multi-line CSV file is read by one
task, so large feeds should arrive as many files; files load in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import empty_as_null, parse_timestamp
from ..functions.encoding import repair_text, repair_text_lossy
from ..schemas import FEED_COLUMNS, FEED_TIME_COLUMNS, FINANCIAL, INCIDENTS, MARKET, text_schema
from ..session import prepare_session
from .publish import BRONZE, Warehouse

# Options of the feed files: header row, comma separator, double-quote quoting
# with doubled quotes inside, records that may span lines.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "sep": ","}

# Partition column telling loads apart, and the value of a bulk load.
LOAD_COLUMN = "load_id"
BULK_LOAD = "bulk"

# Columns whose mis-decoded text is repaired on bulk load.
REPAIRED_COLUMNS = {INCIDENTS: ["attack_chain"], FINANCIAL: [], MARKET: []}


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read feed CSV files as text, columns found by their names in the header.

    Raises when the header lacks a feed column or names another one, and when
    the files of one load order their columns differently.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    named = reader.csv(path).columns
    if sorted(named) != sorted(FEED_COLUMNS[feed]):
        raise ValueError(f"the header of {path} does not name the columns of {feed}: {named}")
    # The other files' headers are compared with the first one's as they are read.
    return reader.option("enforceSchema", "false").schema(text_schema(named)).csv(path).select(*FEED_COLUMNS[feed])


def to_bronze(raw: DataFrame, feed: str, lossy_repair: bool = False) -> DataFrame:
    """Field text exact (empty as NULL), record times parsed, chains repaired."""
    times = set(FEED_TIME_COLUMNS[feed])
    repaired = set(REPAIRED_COLUMNS[feed])
    repair = repair_text_lossy if lossy_repair else repair_text
    out = []
    for c in FEED_COLUMNS[feed]:
        text = empty_as_null(F.col(c))
        if c in times:
            out.append(parse_timestamp(c).alias(c))
        elif c in repaired:
            out.append(repair(text).alias(c))
        else:
            out.append(text.alias(c))
    return raw.select(*out)


def bulk_load(spark: SparkSession, path: str, feed: str, warehouse: Warehouse | None = None,
              lossy_repair: bool = False) -> DataFrame:
    """Replace the feed's Bronze table with the CSV files at ``path``."""
    prepare_session(spark)
    warehouse = warehouse or Warehouse.of(spark)
    bronze = to_bronze(read_feed_csv(spark, path, feed), feed, lossy_repair)
    # Loads are partitions of the table: this one replaces all earlier loads,
    # and incremental loads add partitions of their own beside it.
    stored = warehouse.publish(bronze.withColumn(LOAD_COLUMN, F.lit(BULK_LOAD)), BRONZE, feed, [LOAD_COLUMN])
    return stored.drop(LOAD_COLUMN)


def lossy_repair_report(incidents: DataFrame) -> DataFrame:
    """Attack chains before and after the lossy encoding repair."""
    raw = empty_as_null(F.col("attack_chain"))
    return incidents.select(
        empty_as_null(F.col("incident_id")).alias("incident_id"),
        raw.alias("attack_chain_raw"),
        repair_text_lossy(raw).alias("attack_chain_repaired"),
    )
