"""Silver: typed, trimmed, case-normalised copies of the three feeds.

Each job is one projection driven by a column-to-rule table, so Silver keeps
the input row count, never shuffles, and reads only the columns a downstream
plan uses (Spark prunes the projection down to the Parquet scan).  The jobs
accept raw text (feed files) as well as typed Bronze columns: every rule casts
its input to string first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bands
from ..functions import cleaning as C

Rule = Callable[[str], Column]

# Rule per incidents column, in output order.
INCIDENT_RULES: list[tuple[str, Rule]] = [
    ("incident_id", C.clean_text),
    ("company_name", C.clean_text),
    ("company_revenue_usd", C.parse_decimal),
    ("country_hq", C.clean_upper),
    ("industry_primary", C.clean_text),
    ("industry_secondary", C.clean_text),
    ("employee_count", C.parse_long),
    ("is_public_company", C.parse_bool),
    ("stock_ticker", C.clean_upper),
    ("incident_date", C.parse_date),
    ("incident_date_estimated", C.parse_bool),
    ("discovery_date", C.parse_date),
    ("disclosure_date", C.parse_date),
    ("attack_vector_primary", C.clean_lower),
    ("attack_vector_secondary", C.clean_lower),
    ("attack_chain", C.normalize_chain),
    ("attributed_group", C.clean_text),
    ("attribution_confidence", C.clean_lower),
    ("data_compromised_records", C.parse_long),
    ("data_type", C.clean_lower),
    ("systems_affected", C.clean_text),
    ("downtime_hours", C.parse_double),
    ("data_source_primary", C.clean_text),
    ("data_source_secondary", C.clean_text),
    ("data_source_type", C.clean_lower),
    ("confidence_tier", C.parse_long),
    ("quality_score", C.parse_double),
    ("quality_grade", C.clean_title),
    ("review_flag", C.clean_text),
    ("notes", C.clean_text),
    ("created_at", C.parse_timestamp),
    ("updated_at", C.parse_timestamp),
]

# Rule per financial-impact column, in output order.
FINANCIAL_RULES: list[tuple[str, Rule]] = [
    ("incident_id", C.clean_text),
    ("direct_loss_usd", C.parse_decimal),
    ("direct_loss_method", C.clean_lower),
    ("ransom_demanded_usd", C.parse_decimal),
    ("ransom_paid_usd", C.parse_decimal),
    ("ransom_source", C.clean_text),
    ("recovery_cost_usd", C.parse_decimal),
    ("legal_fees_usd", C.parse_decimal),
    ("regulatory_fine_usd", C.parse_decimal),
    ("insurance_payout_usd", C.parse_decimal),
    ("total_loss_usd", C.parse_decimal),
    ("total_loss_method", C.clean_lower),
    ("total_loss_lower_bound", C.parse_decimal),
    ("total_loss_upper_bound", C.parse_decimal),
    ("inflation_adjusted_usd", C.parse_decimal),
    ("cpi_index_used", C.clean_text),
    ("notes", C.clean_text),
    ("created_at", C.parse_timestamp),
    ("updated_at", C.parse_timestamp),
]

# Rule per market-impact column, in output order.
MARKET_RULES: list[tuple[str, Rule]] = [
    ("incident_id", C.clean_text),
    ("stock_ticker", C.clean_upper),
    ("price_7d_before", C.parse_double),
    ("price_disclosure_day", C.parse_double),
    ("price_1d_after", C.parse_double),
    ("price_7d_after", C.parse_double),
    ("price_30d_after", C.parse_double),
    ("volume_avg_30d_baseline", C.parse_long),
    ("volume_disclosure_day", C.parse_long),
    ("sector_index", C.clean_text),
    ("sector_return_same_period", C.parse_double),
    ("abnormal_return_1d", C.parse_double),
    ("abnormal_return_7d", C.parse_double),
    ("abnormal_return_30d", C.parse_double),
    ("car_neg1_to_pos1", C.parse_double),
    ("car_0_to_7", C.parse_double),
    ("car_0_to_30", C.parse_double),
    ("car_0_to_90", C.parse_double),
    ("t_statistic_1d", C.parse_double),
    ("p_value_1d", C.parse_double),
    ("t_statistic_30d", C.parse_double),
    ("p_value_30d", C.parse_double),
    ("earnings_announcement_within_7d", C.parse_bool),
    ("market_cap_at_disclosure", C.parse_decimal),
    ("volume_ratio_disclosure", C.parse_double),
    ("pre_incident_volatility_30d", C.parse_double),
    ("post_incident_volatility_30d", C.parse_double),
    ("days_to_price_recovery", C.parse_long),
    ("notes", C.clean_text),
    ("created_at", C.parse_timestamp),
    ("updated_at", C.parse_timestamp),
]


def clean(df: DataFrame, rules: list[tuple[str, Rule]]) -> DataFrame:
    """Apply one rule per column, keeping the rule table's order."""
    return df.select(*[rule(name).alias(name) for name, rule in rules])


def loaded_at(at: Column | None = None) -> Column:
    """Load time stamp: the run time, or a fixed value for reproducible tests."""
    return (at if at is not None else F.current_timestamp()).cast("timestamp")


def silver_incidents(bronze: DataFrame, at: Column | None = None) -> DataFrame:
    """Clean incident records: one Silver row per Bronze row, 33 columns."""
    return clean(bronze, INCIDENT_RULES).withColumn("silver_loaded_at", loaded_at(at))


def silver_losses(bronze: DataFrame, at: Column | None = None) -> DataFrame:
    """Clean financial-impact records and add the two quality flags (22 columns)."""
    cleaned = clean(bronze, FINANCIAL_RULES)
    return cleaned.withColumns({
        "is_loss_range_valid": bands.is_loss_range_valid(
            "total_loss_lower_bound", "total_loss_upper_bound"),
        "is_ransom_paid_gt_demanded": bands.is_ransom_paid_gt_demanded(
            "ransom_paid_usd", "ransom_demanded_usd"),
        "silver_loaded_at": loaded_at(at),
    })


def silver_market(bronze: DataFrame, at: Column | None = None) -> DataFrame:
    """Clean market-reaction records and add the next-day price change (33 columns)."""
    cleaned = clean(bronze, MARKET_RULES)
    return cleaned.withColumns({
        "pct_change_disclosure_to_1d": bands.pct_change(
            "price_disclosure_day", "price_1d_after"),
        "silver_loaded_at": loaded_at(at),
    })


# Rules per feed, keyed by the Bronze table name.
FEED_RULES = {
    "incidents_master": INCIDENT_RULES,
    "financial_impact": FINANCIAL_RULES,
    "market_impact": MARKET_RULES,
}
