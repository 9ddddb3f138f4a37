"""Dashboard analyses over the reporting view's rows.

Each function takes the reporting rows (see
:func:`incident_lakehouse.plans.gold.reporting_rows`) or a Silver table and
returns one small aggregate.  All are declarative group-bys: partial
aggregation runs before each shuffle, and top-k reports use a distributed
ordered take.  NULL group values form groups of their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.measures import (
    avg_money,
    incidents,
    kpi_measures,
    money_sum,
    per_incident_rollup,
)

# Return horizons of the market feed, short to long.
RETURN_HORIZONS = [
    "abnormal_return_1d", "abnormal_return_7d", "abnormal_return_30d",
    "car_neg1_to_pos1", "car_0_to_7", "car_0_to_30", "car_0_to_90",
]

# Loss components, then the total.
LOSS_COMPONENTS = [
    "direct_loss_usd", "ransom_paid_usd", "recovery_cost_usd", "legal_fees_usd",
    "regulatory_fine_usd", "insurance_payout_usd", "total_loss_usd",
]

# Days-to-recovery buckets: (label, lowest day, highest day), open ends as None.
RECOVERY_BUCKETS = [("0-7", None, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None)]

SIGNIFICANCE_LEVEL = 0.05
PERCENTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def kpi_overview(view: DataFrame) -> DataFrame:
    """Incidents, total and average loss, average downtime over all rows."""
    return view.agg(*kpi_measures())


def _kpi_by(view: DataFrame, by: Sequence[str]) -> DataFrame:
    return view.groupBy(*by).agg(*kpi_measures())


def industry_comparison(view: DataFrame) -> DataFrame:
    return _kpi_by(view, ["industry_primary"])


def country_comparison(view: DataFrame) -> DataFrame:
    return _kpi_by(view, ["country_hq"])


def severity_analysis(view: DataFrame) -> DataFrame:
    return _kpi_by(view, ["severity_band"])


def public_vs_private(view: DataFrame) -> DataFrame:
    flag = F.col("company_is_public_company")
    kind = F.when(flag, F.lit("public")).when(~flag, F.lit("private")).otherwise(F.lit("unknown"))
    return view.withColumn("company_type", kind).groupBy("company_type").agg(*kpi_measures())


def _trend(view: DataFrame, by: Sequence[str]) -> DataFrame:
    return view.groupBy(*by).agg(
        incidents().alias("incidents"), money_sum("total_loss_usd").alias("total_loss_usd")
    )


def incident_trend(view: DataFrame, grain: str = "year") -> DataFrame:
    """Incidents and loss per ``year``, ``quarter`` or ``month`` of the incident date."""
    by = {"year": ["incident_year"], "quarter": ["incident_year", "incident_quarter"],
          "month": ["incident_year", "incident_month"]}[grain]
    return _trend(view, by)


def filter_incidents(
    view: DataFrame,
    industries: Sequence[str] | None = None,
    countries: Sequence[str] | None = None,
    attack_vectors: Sequence[str] | None = None,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
) -> DataFrame:
    """Optional dashboard filters; a filtered column drops its NULL rows.

    Filters are plain predicates, so they push down into the scans below the
    joins where the column comes from.
    """
    out = view
    if industries is not None:
        out = out.where(F.col("industry_primary").isin(list(industries)))
    if countries is not None:
        out = out.where(F.col("country_hq").isin(list(countries)))
    if attack_vectors is not None:
        out = out.where(F.col("attack_vector_primary").isin(list(attack_vectors)))
    if date_from is not None:
        out = out.where(F.col("incident_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        out = out.where(F.col("incident_date") <= F.lit(date_to).cast("date"))
    return out


def filtered_kpi_overview(view: DataFrame, **filters) -> DataFrame:
    return kpi_overview(filter_incidents(view, **filters))


def _top_k(grouped: DataFrame, order: list[Column], k: int, columns: Sequence[str]) -> DataFrame:
    top = grouped.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), *columns)


def top_industries_by_loss(view: DataFrame, k: int = 10) -> DataFrame:
    grouped = _trend(view, ["industry_primary"])
    order = [F.col("total_loss_usd").desc_nulls_last(), F.col("industry_primary").asc_nulls_first()]
    return _top_k(grouped, order, k, ["industry_primary", "total_loss_usd", "incidents"])


def top_companies_by_loss(view: DataFrame, k: int = 20) -> DataFrame:
    grouped = _trend(view.where(F.col("company_name").isNotNull()), ["company_name"])
    order = [F.col("total_loss_usd").desc_nulls_last(), F.col("company_name").asc()]
    return _top_k(grouped, order, k, ["company_name", "total_loss_usd", "incidents"])


def repeat_victim_companies(view: DataFrame) -> DataFrame:
    return (
        view.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            incidents().alias("incidents"),
            F.min("incident_date").alias("first_incident_date"),
            F.max("incident_date").alias("last_incident_date"),
            money_sum("total_loss_usd").alias("total_loss_usd"),
        )
        .where(F.col("incidents") >= 2)
    )


def threat_group_activity(view: DataFrame) -> DataFrame:
    rows = view.where(F.col("attributed_group").isNotNull())
    out = per_incident_rollup(
        rows, ["attributed_group", "incident_year"],
        flags={"confirmed": F.col("attribution_confidence") == F.lit("confirmed")},
        sums={"total_loss_usd": F.col("total_loss_usd")},
    )
    return out.select("attributed_group", "incident_year", "incidents", "confirmed",
                      F.col("total_loss_usd").cast("decimal(38,9)").alias("total_loss_usd"))


def loss_growth_by_year(view: DataFrame) -> DataFrame:
    totals = (view.where(F.col("incident_year").isNotNull())
              .groupBy("industry_primary", "incident_year")
              .agg(money_sum("total_loss_usd").alias("total_loss_usd")))
    prev = totals.select(
        F.col("industry_primary").alias("_p_industry"),
        (F.col("incident_year") + 1).alias("_p_year"),
        F.col("total_loss_usd").alias("prev_total_loss_usd"),
    )
    joined = totals.join(
        prev,
        totals["industry_primary"].eqNullSafe(prev["_p_industry"]) & (totals["incident_year"] == prev["_p_year"]),
        "left",
    )
    growth = F.try_divide(
        (F.col("total_loss_usd") - F.col("prev_total_loss_usd")).cast("double"),
        F.nullif(F.col("prev_total_loss_usd"), F.lit(0)).cast("double"),
    )
    return joined.select("industry_primary", "incident_year", "total_loss_usd", "prev_total_loss_usd",
                         growth.alias("growth"))


def cumulative_loss_by_month(view: DataFrame) -> DataFrame:
    """Running loss total over months; the month series is small (one row per month)."""
    months = (view.where(F.col("incident_year").isNotNull() & F.col("incident_month").isNotNull())
              .groupBy("incident_year", "incident_month")
              .agg(incidents().alias("incidents"), money_sum("total_loss_usd").alias("month_loss_usd")))
    running = Window.orderBy("incident_year", "incident_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "incident_year", "incident_month", "incidents", "month_loss_usd",
        F.sum(F.coalesce(F.col("month_loss_usd"), F.lit(0).cast("decimal(38,9)"))).over(running)
        .cast("decimal(38,9)").alias("cumulative_loss_usd"),
    )


def weekday_incident_profile(view: DataFrame) -> DataFrame:
    """Incidents per weekday and their share of all incidents.

    One ``rollup`` yields the per-day rows and the grand total together (an
    incident revised onto another date counts on both days but once overall);
    the share then divides by the total over at most eight result rows.
    """
    out = view.rollup("incident_day_name").agg(
        F.grouping_id().alias("_level"),
        incidents().alias("incidents"),
        money_sum("total_loss_usd").alias("total_loss_usd"),
    )
    everything = F.max(F.when(F.col("_level") == 1, F.col("incidents"))).over(Window.partitionBy())
    return out.withColumn("_all", everything).where(F.col("_level") == 0).select(
        "incident_day_name", "incidents",
        F.try_divide(F.col("incidents").cast("double"), F.col("_all").cast("double")).alias("share"),
        "total_loss_usd",
    )


def insurance_coverage_by_industry(view: DataFrame) -> DataFrame:
    covered = F.col("insurance_payout_usd").isNotNull() & F.col("total_loss_usd").isNotNull()
    out = per_incident_rollup(
        view, ["industry_primary"],
        flags={"insured_incidents": F.col("insurance_payout_usd").isNotNull()},
        sums={
            "covered_rows": covered.cast("long"),
            "insured_usd": F.when(covered, F.col("insurance_payout_usd")),
            "loss_usd": F.when(covered, F.col("total_loss_usd")),
        },
    )
    insured = F.col("insured_usd").cast("decimal(38,9)")
    loss = F.col("loss_usd").cast("decimal(38,9)")
    return out.select(
        "industry_primary",
        F.coalesce(F.col("covered_rows"), F.lit(0)).cast("long").alias("covered_rows"),
        insured.alias("insured_usd"), loss.alias("loss_usd"),
        F.try_divide(insured.cast("double"), F.nullif(loss, F.lit(0)).cast("double")).alias("coverage_ratio"),
        "insured_incidents",
    )


def _describe_days(view: DataFrame, col: str) -> DataFrame:
    """Count, mean, interpolated median and extremes of a day count per industry.

    The exact median keeps one counter per distinct value of the group, and a
    day count has few distinct values, so its state stays small at any size.
    """
    rows = view.where(F.col(col).isNotNull())
    return rows.groupBy("industry_primary").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(col).alias("mean_days"),
        F.percentile(F.col(col), F.lit(0.5)).cast("double").alias("median_days"),
        F.min(col).cast("long").alias("min_days"),
        F.max(col).cast("long").alias("max_days"),
    )


def detection_timeline(view: DataFrame) -> DataFrame:
    return _describe_days(view, "days_to_discovery")


def disclosure_delay(view: DataFrame) -> DataFrame:
    return _describe_days(view, "days_to_disclosure")


def market_reaction(view: DataFrame) -> DataFrame:
    return view.where(F.col("has_market_impact")).groupBy("industry_primary").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("pct_change_disclosure_to_1d").alias("avg_pct_change_1d"),
        F.avg("abnormal_return_1d").alias("avg_abnormal_return_1d"),
        F.avg("days_to_price_recovery").alias("avg_days_to_price_recovery"),
    )


def return_horizons(view: DataFrame) -> DataFrame:
    """Count, mean and share of negative values for each of the seven horizons.

    One pass computes all seven sets of measures; the seven result rows are
    then formed from that single row, so the data is never expanded.
    """
    rows = view.where(F.col("has_market_impact"))
    aggs = []
    for h in RETURN_HORIZONS:
        aggs += [F.count(h).alias(f"{h}__n"), F.avg(h).alias(f"{h}__mean"),
                 F.avg(F.when(F.col(h).isNotNull(), (F.col(h) < 0).cast("double"))).alias(f"{h}__neg")]
    one = rows.agg(*aggs)
    stack = F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"{h}__n").alias("n"),
                 F.col(f"{h}__mean").alias("mean_return"), F.col(f"{h}__neg").alias("negative_share"))
        for h in RETURN_HORIZONS
    ])
    return one.select(F.inline(stack))


def attack_vector_analysis(view: DataFrame) -> DataFrame:
    out = per_incident_rollup(
        view, ["attack_vector_primary"],
        flags={"ransom_cases": F.col("is_ransom_case"), "breaches": F.col("is_data_breach")},
        sums={
            "total_loss_usd": F.col("total_loss_usd"),
            "_loss_n": F.col("total_loss_usd").isNotNull().cast("long"),
            "_dt_sum": F.when(~F.isnan("downtime_hours"), F.col("downtime_hours")),
            "_dt_n": (F.col("downtime_hours").isNotNull() & ~F.isnan("downtime_hours")).cast("long"),
        },
    )
    total = F.col("total_loss_usd").cast("decimal(38,9)")
    return out.select(
        "attack_vector_primary", "incidents", total.alias("total_loss_usd"),
        F.try_divide(total.cast("double"), F.nullif(F.col("_loss_n"), F.lit(0)).cast("double")).alias("avg_loss_usd"),
        F.try_divide(F.col("_dt_sum"), F.nullif(F.col("_dt_n"), F.lit(0)).cast("double")).alias("avg_downtime_hours"),
        "ransom_cases", "breaches",
    )


def loss_component_breakdown(view: DataFrame) -> DataFrame:
    return view.groupBy("industry_primary").agg(*[money_sum(c).alias(c) for c in LOSS_COMPONENTS])


def ransom_analysis(view: DataFrame) -> DataFrame:
    rows = view.where(F.col("is_ransom_case"))
    paid, demanded = F.col("ransom_paid_usd"), F.col("ransom_demanded_usd")
    out = per_incident_rollup(
        rows, ["incident_year"],
        flags={"paid_cases": paid > F.lit(0)},
        sums={
            "total_demanded_usd": demanded,
            "total_paid_usd": paid,
            "overpaid_rows": F.coalesce(paid > demanded, F.lit(False)).cast("long"),
        },
    )
    return out.select(
        "incident_year", F.col("incidents").alias("ransom_cases"), "paid_cases",
        F.col("total_demanded_usd").cast("decimal(38,9)").alias("total_demanded_usd"),
        F.col("total_paid_usd").cast("decimal(38,9)").alias("total_paid_usd"),
        F.coalesce(F.col("overpaid_rows"), F.lit(0)).cast("long").alias("overpaid_rows"),
    )


def breach_size_analysis(view: DataFrame) -> DataFrame:
    return view.groupBy("record_breach_band").agg(
        incidents().alias("incidents"),
        F.sum("data_compromised_records").cast("long").alias("total_records"),
        money_sum("total_loss_usd").alias("total_loss_usd"),
        avg_money("total_loss_usd").alias("avg_loss_usd"),
    )


def inflation_adjusted_loss_by_year(view: DataFrame) -> DataFrame:
    both = F.col("total_loss_usd").isNotNull() & F.col("inflation_adjusted_usd").isNotNull()
    out = view.groupBy("incident_year").agg(
        money_sum("total_loss_usd").alias("total_loss_usd"),
        money_sum("inflation_adjusted_usd").alias("inflation_adjusted_usd"),
        F.sum(F.when(both, F.col("inflation_adjusted_usd"))).alias("_adj"),
        F.sum(F.when(both, F.col("total_loss_usd"))).alias("_tot"),
    )
    return out.select(
        "incident_year", "total_loss_usd", "inflation_adjusted_usd",
        F.try_divide(F.col("_adj").cast("double"), F.nullif(F.col("_tot"), F.lit(0)).cast("double"))
        .alias("adjustment_factor"),
    )


def severity_by_attack_vector(view: DataFrame) -> DataFrame:
    sev = F.col("severity_band")
    out = per_incident_rollup(
        view, ["attack_vector_primary"],
        flags={name: sev == F.lit(label) for name, label in
               (("critical", "Critical"), ("high", "High"), ("medium", "Medium"), ("low", "Low"))},
    )
    return out.select("attack_vector_primary", "critical", "high", "medium", "low",
                      F.col("incidents").alias("total"))


def discovery_to_disclosure_gap(view: DataFrame) -> DataFrame:
    rows = view.where(F.col("discovery_date").isNotNull() & F.col("disclosure_date").isNotNull())
    gap = F.datediff(F.col("disclosure_date"), F.col("discovery_date")).cast("long")
    return rows.withColumn("_gap", gap).groupBy("incident_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_gap").alias("avg_gap_days"),
        F.max("_gap").alias("max_gap_days"),
        F.count(F.when(F.col("_gap") < 0, F.lit(1))).alias("disclosed_first"),
    )


def industry_country_rollup(view: DataFrame) -> DataFrame:
    """Industry-by-country losses with industry subtotals and a grand total.

    ``rollup`` computes all three levels in one aggregation; ``grouping_id``
    tells a subtotal apart from a NULL group value.
    """
    out = view.rollup("industry_primary", "country_hq").agg(
        F.grouping_id().alias("_level"),
        incidents().alias("incidents"),
        money_sum("total_loss_usd").alias("total_loss_usd"),
    )
    level = (F.when(F.col("_level") == 0, F.lit("industry_country"))
             .when(F.col("_level") == 1, F.lit("industry"))
             .otherwise(F.lit("total")))
    return out.select(level.alias("level"), "industry_primary", "country_hq", "incidents", "total_loss_usd")


def source_quality_distribution(view: DataFrame) -> DataFrame:
    out = per_incident_rollup(
        view, ["quality_grade", "confidence_tier"],
        flags={"needs_review": F.col("review_flag").isNotNull()},
        sums={"_score": F.col("quality_score"), "_score_n": F.col("quality_score").isNotNull().cast("long")},
    )
    return out.select(
        "quality_grade", "confidence_tier", "incidents",
        F.try_divide(F.col("_score"), F.nullif(F.col("_score_n"), F.lit(0)).cast("double")).alias("avg_quality_score"),
        "needs_review",
    )


def price_recovery_distribution(view: DataFrame) -> DataFrame:
    days = F.col("days_to_price_recovery")
    bucket = None
    for label, low, high in RECOVERY_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= F.lit(low))
        if high is not None:
            cond = cond & (days <= F.lit(high))
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    rows = view.where(F.col("has_market_impact") & days.isNotNull()).withColumn("bucket", bucket)
    return rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        incidents().alias("incidents"),
        F.avg("abnormal_return_30d").alias("avg_abnormal_return_30d"),
    )


def _approx_quantiles(view: DataFrame, col: str, out_type: str) -> DataFrame:
    rows = view.where(F.col(col).isNotNull())
    q = F.percentile_approx(F.col(col).cast("double"), PERCENTILES, QUANTILE_ACCURACY)
    out = rows.groupBy("industry_primary").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "industry_primary", "n",
        *[F.col("_q")[i].cast(out_type).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_detection_quantiles(view: DataFrame) -> DataFrame:
    """Approximate discovery-delay percentiles per industry with bounded state."""
    return _approx_quantiles(view, "days_to_discovery", "long")


def approx_loss_quantiles_by_industry(view: DataFrame) -> DataFrame:
    """Approximate loss percentiles per industry with bounded state."""
    return _approx_quantiles(view, "total_loss_usd", "double")


def approx_distinct_companies_by_industry(silver_incidents: DataFrame, silver_losses: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of the companies that lost data or money, per industry.

    A row shows a loss if it counts compromised records, or if its incident has a
    loss record with a total above 0.  ``rows`` counts all rows of the industry.
    """
    lost = silver_losses.where("incident_id IS NOT NULL AND total_loss_usd > 0").select("incident_id").distinct().withColumn("_lost", F.lit(True))
    rows = silver_incidents.select("incident_id", "industry_primary", "company_name", "data_compromised_records").join(lost, "incident_id", "left")
    shown = F.coalesce(F.col("_lost"), F.lit(False)) | F.coalesce(F.col("data_compromised_records") > 0, F.lit(False))
    return rows.groupBy("industry_primary").agg(
        F.approx_count_distinct(F.when(shown, F.col("company_name")), DISTINCT_RSD).cast("double").alias("approx_companies"),
        F.count(F.lit(1)).alias("rows"),
    )


def data_type_breakdown(silver_incidents: DataFrame) -> DataFrame:
    return silver_incidents.groupBy("data_type").agg(
        incidents().alias("incidents"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("data_compromised_records").cast("long").alias("total_records"),
    )


def significant_market_reactions(silver_market: DataFrame) -> DataFrame:
    rows = silver_market.where(F.col("p_value_1d").isNotNull())
    sig = F.col("p_value_1d") < F.lit(SIGNIFICANCE_LEVEL)
    return rows.groupBy("sector_index").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(sig, F.lit(1))).alias("significant"),
        F.try_divide(F.count(F.when(sig, F.lit(1))).cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("significant_share"),
        F.avg(F.when(sig, F.col("abnormal_return_1d"))).alias("avg_significant_return"),
    )


def earnings_confounded_reactions(silver_market: DataFrame) -> DataFrame:
    return silver_market.groupBy("earnings_announcement_within_7d").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("abnormal_return_1d").alias("avg_abnormal_return_1d"),
        F.avg("car_0_to_7").alias("avg_car_0_to_7"),
        F.avg("car_0_to_30").alias("avg_car_0_to_30"),
    )


def volatility_shift_by_sector(silver_market: DataFrame) -> DataFrame:
    pre, post = F.col("pre_incident_volatility_30d"), F.col("post_incident_volatility_30d")
    rows = silver_market.where(pre.isNotNull() & post.isNotNull() & ~F.isnan(pre) & ~F.isnan(post))
    return rows.groupBy("sector_index").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(pre).alias("avg_pre"),
        F.avg(post).alias("avg_post"),
        F.avg(post - pre).alias("avg_shift"),
        F.avg((post > pre).cast("double")).alias("rising_share"),
    )
