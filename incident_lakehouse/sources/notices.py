"""Storage notices: which object landed, and which Bronze table it feeds.

A notice is a UTF-8 JSON object; only its top-level ``name`` member matters.
Decoding uses Spark's variant type, so the JSON is parsed on the JVM and the
member's JSON type can be checked (a number or a nested object is not a name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import FEEDS

INVALID_JSON = "invalid_json"
MISSING_NAME = "missing_name"


def decoded_name(payload: Column) -> tuple[Column, Column]:
    """(file_name, error) of a notice payload.

    ``file_name`` is the payload's top-level ``name`` when the payload is a
    JSON object and ``name`` is a non-empty string, kept exactly.  Otherwise it
    is NULL and ``error`` says why: ``invalid_json`` for anything that is not a
    JSON object, ``missing_name`` when the member is absent, null, not a string
    or empty.
    """
    # Within brackets, text after the object can't be overlooked: it breaks the list or adds to it.
    values = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    v = F.variant_get(values, "$[0]", "variant")
    alone = F.variant_get(values, "$[1]", "variant").isNull()
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & alone, F.lit(False))
    member = F.variant_get(v, "$.name", "variant")
    is_string = F.coalesce(F.schema_of_variant(member) == F.lit("STRING"), F.lit(False))
    text = F.variant_get(member, "$", "string")
    usable = is_object & is_string & (F.length(text) > 0)
    file_name = F.when(usable, text)
    error = (F.when(~is_object, F.lit(INVALID_JSON))
             .when(~usable, F.lit(MISSING_NAME)))
    return file_name, error


def decode_notices(notices: DataFrame) -> DataFrame:
    """One row per notice row: ids and times copied, the object name or an error."""
    file_name, error = decoded_name(F.col("payload"))
    return notices.select(
        "message_id", F.col("publish_time").cast("timestamp").alias("publish_time"), "delivery_attempt",
        file_name.alias("file_name"), error.alias("error"),
    )


def target_table(name: Column) -> Column:
    """Bronze table of an object name: the first feed name it contains, else NULL.

    The test is case-sensitive on the whole name, in the order incidents,
    financial impact, market impact.
    """
    expr = None
    for feed in FEEDS:
        cond = name.contains(feed)
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    return expr


def route_arrivals(decoded: DataFrame) -> DataFrame:
    """One row per announced object name with its target and notice count."""
    return (
        decoded.where(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("notices"), F.min("publish_time").alias("first_publish_time"))
        .select("file_name", target_table(F.col("file_name")).alias("target_table"), "notices",
                "first_publish_time")
    )


def late_notices(decoded: DataFrame, landed: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Notices first published more than ``min_delay_seconds`` after their file landed.

    Notices are reduced to one row per message id (earliest publish time,
    delivery count) before the join to the landing listing, so the join moves
    one row per notice and one per file.
    """
    per_message = decoded.groupBy("message_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("publish_time").alias("publish_time"),
        F.count(F.lit(1)).alias("deliveries"),
    ).where(F.col("file_name").isNotNull())
    files = landed.select(F.col("path").alias("file_name"),
                          F.col("modification_time").cast("timestamp").alias("modification_time"))
    joined = per_message.join(files, "file_name", "inner")
    delay_micros = F.unix_micros("publish_time") - F.unix_micros("modification_time")
    return joined.where(delay_micros > F.lit(min_delay_seconds * 1_000_000)).select(
        "message_id", "file_name", "modification_time", "publish_time",
        F.floor(delay_micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        "deliveries",
    )
