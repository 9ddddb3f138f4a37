"""Monthly summaries per industry that merge into those of any range of months.

A summary holds sketches: one of the distinct incidents and one of the losses'
distribution.  Sketches of parts merge into the sketch of the whole, so a range
is answered from a few stored rows per industry, without the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Registers of the distinct count, as a power of two: a standard error of 0.8%.
DISTINCT_REGISTERS = 14
#: Size of the quantile sketch: ranks are off by less than half a percent of the losses.
QUANTILE_SIZE = 800


def monthly_summaries(view: DataFrame) -> DataFrame:
    """One row per industry (NULL its own group) and month of the reporting rows with an incident date."""
    loss = F.col("total_loss_usd").cast("double")
    return (view.where("incident_date IS NOT NULL")
            .groupBy("industry_primary", F.trunc("incident_date", "month").alias("month_start"))
            .agg(F.hll_sketch_agg("incident_id", DISTINCT_REGISTERS).alias("incidents"), F.count("total_loss_usd").alias("losses"),
                 F.kll_sketch_agg_double(loss, QUANTILE_SIZE).alias("loss_sketch")))


def _merged() -> list[Column]:
    with_losses = F.when(F.col("losses") > 0, F.col("loss_sketch"))
    return [F.hll_union_agg("incidents").alias("incidents"), F.sum("losses").alias("losses"), F.kll_merge_agg_double(with_losses).alias("loss_sketch")]


def _estimates(merged: DataFrame, *by: str) -> DataFrame:
    """Incidents, losses, and the median and ninth decile of the losses."""
    def quantile(share: float) -> Column:
        return F.when(F.col("losses") > 0, F.kll_sketch_get_quantile_double("loss_sketch", F.lit(share)))

    return merged.select(*by, F.hll_sketch_estimate("incidents").cast("double").alias("approx_incidents"), "losses",
                         quantile(0.5).alias("p50_loss_usd"), quantile(0.9).alias("p90_loss_usd"))


def rolling_summary(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each summary, the estimates over its month and those before it, ``months`` in all."""
    ahead = summaries.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    merged = (ahead.withColumn("month_start", F.add_months("month_start", F.col("ahead")))
              .groupBy("industry_primary", "month_start").agg(F.min("ahead").alias("nearest"), *_merged()))
    return _estimates(merged.where("nearest = 0"), "industry_primary", "month_start")


def summary_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The estimates per industry over the months from ``first`` to ``last``, both by their first day."""
    some = summaries.where(F.col("month_start").between(F.lit(first), F.lit(last)))
    return _estimates(some.groupBy("industry_primary").agg(*_merged()), "industry_primary")
