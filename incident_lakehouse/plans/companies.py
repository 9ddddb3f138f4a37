"""One master record per company, whatever its name's case and spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import UNICODE_WHITESPACE
from ..operators.majority import majority

MASTER_COLUMNS = ("company_name", "stock_ticker", "country_hq", "industry_primary", "is_public_company")


def match_name(name: Column) -> Column:
    """What the spellings of one company have in common: lower case, and one space for each run of white space."""
    spaces = "".join(f"\\x{{{ord(c):X}}}" for c in UNICODE_WHITESPACE)
    return F.lower(F.regexp_replace(name, f"[{spaces}]+", " "))


def company_master(silver_incidents: DataFrame) -> DataFrame:
    """Merge the spellings of each company.

    The name and each attribute are the value on most of the company's rows; see
    :func:`~incident_lakehouse.operators.majority.majority` for ties.  Rows without a name are left out.
    """
    named = silver_incidents.where(F.col("company_name").isNotNull()).withColumn("match_name", match_name(F.col("company_name")))
    merged = majority(named, "match_name", MASTER_COLUMNS, distinct=("company_name", "incident_id"))
    return merged.select("match_name", *MASTER_COLUMNS, F.col("distinct_company_name").alias("spellings"), "records",
                         F.col("distinct_incident_id").alias("incidents"))
