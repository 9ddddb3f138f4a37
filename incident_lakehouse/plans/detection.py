"""How long breaches stay undiscovered, with those that are still open counted in.

Leaving open cases out makes detection look faster than it is, since long cases
are the ones still open.  The product-limit estimate keeps each open case among
those at risk for as long as it is known to have lasted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cases(silver_incidents: DataFrame) -> DataFrame:
    """Each incident's latest record as ``industry_primary``, ``day`` (its length so far) and ``found``.

    A case lasts from the incident to its discovery, or to the record's last update
    while it is open; negative lengths count as 0.  Cases without a length are left out.
    """
    columns = ["incident_date", "discovery_date", "industry_primary"]
    # Of equally late records the lowest values hold, NULL last.
    ties = [F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in columns]
    recorded = silver_incidents.where("incident_id IS NOT NULL").select("incident_id", "updated_at", "created_at", F.struct(*ties).alias("values"))
    latest = F.struct("updated_at", "created_at")
    # First the least values of each pair of times, then the latest pair: both are partial aggregates.
    per_time = recorded.groupBy("incident_id", "updated_at", "created_at").agg(F.min("values").alias("values"))
    kept = per_time.groupBy("incident_id").agg(F.max(F.struct(latest.alias("at"), F.col("values"))).alias("kept"))
    values = {c: F.col(f"kept.values.{c}.value") for c in columns}
    end = F.coalesce(values["discovery_date"], F.col("kept.at.updated_at").cast("date"))
    length = F.greatest(F.lit(0), F.datediff(end, values["incident_date"])).cast("long")
    return kept.where(F.datediff(end, values["incident_date"]).isNotNull()).select(
        values["industry_primary"].alias("industry_primary"), length.alias("day"), values["discovery_date"].isNotNull().alias("found"))


def undiscovered_share(silver_incidents: DataFrame) -> DataFrame:
    """Per industry and day on which cases were discovered: cases at risk, discoveries, and the share still undiscovered.

    Cases are counted per day before they are put in order, so an industry costs a
    task one row per day, however many incidents it has.
    """
    days = cases(silver_incidents).groupBy("industry_primary", "day").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if("found").alias("discovered"))
    by_day = Window.partitionBy("industry_primary").orderBy("day")
    at_risk = F.sum("cases").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    counted = days.withColumn("at_risk", at_risk).where("discovered > 0")
    # The product as a sum of logarithms; once all at risk are discovered, nothing is left.
    left = F.when(F.col("discovered") < F.col("at_risk"), F.log(1 - F.col("discovered") / F.col("at_risk"))).otherwise(F.lit(float("-inf")))
    return counted.select("industry_primary", "day", "at_risk", "discovered", F.exp(F.sum(left).over(by_day)).alias("share_undiscovered"))
