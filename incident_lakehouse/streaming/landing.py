"""Landed CSV files, as rows of text: split into records, bound to columns and checked.

A landing area is a DataFrame with one row per file: ``path``, the object name,
and ``content``, the file's text.  A table of that form serves as it is;
:func:`landing_folder` reads a folder that way.  Names are only ever compared
as text, so any character may stand in them, and no list of files passes
through the driver.

A record is bad when its field count differs from its feed's, when a quoted
field is never closed, or when a non-empty ``created_at`` or ``updated_at`` is
not an ISO-8601 time.  Blank lines are no records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import parse_timestamp
from ..schemas import FEED_COLUMNS
from ..sources.notices import target_table

# A field as written: in quotes (doubled within, any line end allowed), or plain text up to a comma or line end.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}(?:"{_PLAIN})?+|{_PLAIN})'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_NEVER_CLOSED = rf"\A(?:{_FIELD},)*+{_OPEN_QUOTE}\z"


def landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """The files below a folder of shared storage, as ``path`` and ``content``.

    Names that start with ``_`` or ``.`` are skipped, as Spark does for any input.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = file_system.makeQualified(path).toString() + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(F.expr(f"substring(path, {len(prefix) + 1})").alias("path"),
                        F.make_valid_utf8(F.col("content").cast("string")).alias("content"))


def _fields(record: Column) -> Column:
    """The field texts of one record, without their quotes."""
    def text(field: Column) -> Column:
        inner = F.regexp_replace(field, rf'\A"((?:[^"]++|"")*+)(?:"|\z)', "$1")
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    # Each match starts at a comma, so that an empty field is a match of its own.
    written = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))
    return F.transform(written, text)


def landed_records(files: DataFrame) -> DataFrame:
    """One row per record of each file, the header at ``position`` 0; an empty file has one row without fields.

    All columns of ``files`` but ``content`` stay.  Added are ``target_table``,
    ``header`` (the first record's fields), ``position``, ``fields`` and ``unclosed``.
    """
    kept = [c for c in files.columns if c != "content"]
    text = F.regexp_replace("content", r"\A\x{FEFF}", "")
    split = files.select(
        *kept, target_table(F.col("path")).alias("target_table"),
        F.filter(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda r: r != "").alias("_records"))
    rows = split.select(*kept, "target_table", _fields(F.get("_records", F.lit(0))).alias("header"),
                        F.posexplode_outer("_records").alias("position", "_record"))
    return rows.select(*kept, "target_table", "header", "position", _fields(F.col("_record")).alias("fields"),
                       F.col("_record").rlike(_NEVER_CLOSED).alias("unclosed"))


def _per_feed(value) -> Column:
    """``value(columns)`` of the feed named by ``target_table``; NULL without one."""
    return reduce(lambda chain, feed: chain.when(F.col("target_table") == feed, value(FEED_COLUMNS[feed])),
                  FEED_COLUMNS, F.when(F.lit(False), None))


def bind_by_header(records: DataFrame) -> DataFrame:
    """Put fields into feed order by their names in the header.

    ``header_fits`` says whether the header names each column of the feed once
    and nothing else; records of other files keep their order, as do records
    with a field too many or too few.
    """
    names = _per_feed(lambda columns: F.array(*[F.lit(c) for c in columns]))
    fits = F.coalesce(F.sort_array("header") == F.sort_array(names), F.lit(False))
    ordered = F.transform(names, lambda n: F.get("fields", F.array_position("header", n).cast("int") - 1))
    return records.withColumns({
        "header_fits": fits,
        "fields": F.when(fits & (F.size("fields") == F.size("header")), ordered).otherwise(F.col("fields")),
    })


def _fault(kind: str, column: str = "") -> Column:
    return F.struct(F.lit(kind).alias("fault"), F.lit(column).alias("column_name"))


def list_faults(records: DataFrame) -> DataFrame:
    """Add ``faults``: how a record breaks its feed's layout; NULL for files of no feed.

    A fault names its kind and column.  ``field_count`` stands alone, for a record with a
    field too many or too few, or whose last field is never closed, so that they can't be
    counted.  Otherwise each wrong record time is a ``bad_time``.
    """
    names = ("created_at", "updated_at")
    times = {f"_{name}": _per_feed(lambda columns, name=name: F.get("fields", F.lit(columns.index(name)))) for name in names}
    bad_times = F.array(*[
        F.when(F.coalesce(F.length(f"_{name}") > 0, F.lit(False)) & parse_timestamp(f"_{name}").isNull(), _fault("bad_time", name))
        for name in names])
    uncounted = (F.size("fields") != _per_feed(lambda columns: F.lit(len(columns)))) | F.col("unclosed")
    return records.withColumns(times).withColumn("faults", F.when(
        F.col("target_table").isNotNull(),
        F.when(uncounted, F.array(_fault("field_count"))).otherwise(F.array_compact(bad_times)))).drop(*times)


def flag_bad(records: DataFrame) -> DataFrame:
    """Add ``bad``: whether a record breaks its feed's layout; NULL for files of no feed."""
    return list_faults(records).withColumn(
        "bad", F.when(F.col("target_table").isNotNull(), F.size("faults") > 0)).drop("faults")


def file_outcomes(records: DataFrame, *also: str) -> DataFrame:
    """One row per file: its target, data rows, bad rows and whether it may be loaded whole.

    ``also`` names further columns that are the same in all records of a file.
    """
    data = F.col("position") > 0
    counted = records.groupBy("path", "target_table", *also).agg(
        F.count_if(data).alias("data_rows"),
        F.when(F.col("target_table").isNotNull(), F.count_if(data & F.col("bad"))).alias("bad_rows"))
    return counted.withColumn("status", F.when(F.col("bad_rows") == 0, "SUCCESS").otherwise("FAILED"))


def validate_landed(files: DataFrame) -> DataFrame:
    """One row per landed file: target table, data rows, bad rows and status."""
    return file_outcomes(flag_bad(landed_records(files.select("path", "content"))))
