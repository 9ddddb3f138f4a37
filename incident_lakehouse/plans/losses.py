"""How known losses develop over the years, and estimates for losses that nobody stated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def loss_development(incidents: DataFrame, losses: DataFrame) -> DataFrame:
    """What was known of each incident year's losses at the end of that year and of every later one.

    An incident counts with the loss record that was its latest at the time, so a
    revision moves the total from the year it came in.  Each record adds its loss in the
    first year that it holds and takes it away in the year of its successor; running
    sums over these few changes per year give all totals, without a row for each incident and year.
    """
    dated = incidents.where("incident_id IS NOT NULL AND incident_date IS NOT NULL").groupBy("incident_id").agg(
        F.year(F.min("incident_date")).cast("long").alias("incident_year"))
    known = F.greatest(F.year("updated_at").cast("long"), F.col("incident_year")).alias("known_year")
    latest = F.max(F.struct("updated_at", "created_at", "total_loss_usd")).alias("latest")
    states = losses.where("updated_at IS NOT NULL").join(dated, "incident_id").groupBy("incident_id", "incident_year", known).agg(latest)
    by_year = Window.partitionBy("incident_id").orderBy("known_year")
    total = F.col("latest.total_loss_usd")
    states = states.select("incident_year", "known_year", total.alias("total"), F.lead("known_year").over(by_year).alias("until"))

    def change(year: str, sign: int) -> Column:
        return F.struct(F.col(year).alias("known_year"), F.lit(sign).alias("incidents"),
                        F.when(F.col("total").isNotNull(), sign).otherwise(0).alias("stated"),
                        (F.col("total") if sign > 0 else F.negative("total")).alias("total"))

    changes = states.select("incident_year", F.inline(F.array(change("known_year", 1), change("until", -1)))).where(
        "known_year IS NOT NULL").groupBy("incident_year", "known_year").agg(*[F.sum(c).alias(c) for c in ("incidents", "stated", "total")])
    last = losses.agg(F.year(F.max("updated_at")).cast("long").alias("last"))
    years = dated.select("incident_year").distinct().join(F.broadcast(last), F.col("incident_year") <= F.col("last"))  # one row
    grid = years.select("incident_year", F.explode(F.sequence("incident_year", "last")).alias("known_year"))
    so_far = Window.partitionBy("incident_year").orderBy("known_year")
    return grid.join(changes, ["incident_year", "known_year"], "left").select(
        "incident_year", "known_year", F.coalesce(F.sum("incidents").over(so_far), F.lit(0)).cast("long").alias("incidents"),
        F.when(F.sum("stated").over(so_far) > 0, F.sum("total").over(so_far)).cast("decimal(38,9)").alias("total_loss_usd"))


#: Amounts that tell something of a record's total loss.
_AMOUNTS = ["direct_loss_usd", "ransom_demanded_usd", "ransom_paid_usd", "recovery_cost_usd", "legal_fees_usd", "regulatory_fine_usd",
            "insurance_payout_usd", "total_loss_lower_bound", "total_loss_upper_bound", "inflation_adjusted_usd"]


def estimate_losses(losses: DataFrame) -> DataFrame:
    """``incident_id``, ``total_loss_usd`` and ``estimated_loss_usd`` of every loss record.

    Each amount of a record points at a total: the amount times the typical ratio of
    totals to such amounts.  The estimate is the mean of these on a log scale, where an
    amount whose ratios vary little weighs more.  Records without any amount get the median total.

    Incidents are cut into halves by a hash, and a record's ratios come from the
    other half only.  So a stated total never has a part in its own estimate, and
    comparing the two shows how good estimates are.  Where the other half states no
    total, a record's amounts are added up as they are; without any, the estimate is 1.
    """
    amounts = {c: F.when(F.col(c) > 0, F.ln(F.col(c).cast("double"))) for c in _AMOUNTS}
    # Records without an id are dealt by their amounts, so that equal ones share a half.
    whose = F.when(F.col("incident_id").isNull(), F.xxhash64(*_AMOUNTS, "total_loss_usd")).otherwise(F.xxhash64("incident_id"))
    half = F.pmod(whose, F.lit(2)).cast("int")
    rows = losses.select("incident_id", "total_loss_usd", half.alias("half"), *[a.alias(c) for c, a in amounts.items()],
                         F.when(F.col("total_loss_usd") > 0, F.ln(F.col("total_loss_usd").cast("double"))).alias("log_total"))
    spread = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    ratios = rows.where("log_total IS NOT NULL").groupBy((1 - F.col("half")).alias("half")).agg(
        F.percentile_approx("log_total", 0.5).alias("usual"),
        *[F.percentile_approx(F.col("log_total") - F.col(c), spread).alias(f"{c}_ratio") for c in _AMOUNTS])
    known = rows.join(F.broadcast(ratios), "half", "left")  # two rows

    def weight(c: str) -> Column:
        ratio = F.col(f"{c}_ratio")
        return F.when(F.col(c).isNotNull() & ratio.isNotNull(), 1 / (F.pow(ratio[2] - ratio[0], F.lit(2)) + 1e-4)).otherwise(0.0)

    def total(parts: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, parts)

    weights = total([weight(c) for c in _AMOUNTS])
    pointed = total([F.when(weight(c) > 0, weight(c) * (F.col(c) + F.col(f"{c}_ratio")[1])).otherwise(0.0) for c in _AMOUNTS])
    plain = total([F.coalesce(F.exp(c), F.lit(0.0)) for c in _AMOUNTS])
    estimate = F.when(weights > 0, F.exp(pointed / weights)).when(F.col("usual").isNotNull(), F.exp("usual")).when(plain > 0, plain).otherwise(1.0)
    return known.select("incident_id", "total_loss_usd", estimate.alias("estimated_loss_usd"))
