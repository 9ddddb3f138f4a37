"""Readers for the stored feed tables.

A data root holds one Parquet table per feed: the incidents, financial-impact
and market-impact records as delivered (every field still text), the files in
the landing area and the storage notices that announce them.  Readers only
name columns; projections downstream prune the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..session import prepare_session

# Table names below a data root.
INCIDENT_FEED = "incident_feed"
INCIDENT_UPDATES = "incident_updates"
LOSS_FEED = "loss_feed"
MARKET_FEED = "market_feed"
LANDED_FILES = "landed_files"
FILE_NOTICES = "file_notices"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds of one data root."""

    incidents: DataFrame
    losses: DataFrame
    market: DataFrame


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    prepare_session(spark)
    return Feeds(
        incidents=read_table(spark, root, INCIDENT_FEED),
        losses=read_table(spark, root, LOSS_FEED),
        market=read_table(spark, root, MARKET_FEED),
    )
