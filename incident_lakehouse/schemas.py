"""Column layouts of the three feeds and of the tables built from them.

Feeds arrive as CSV with one header row and columns in the order listed here;
incremental loads bind columns by this position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Feed names as they appear in file names, which are also the Bronze table names.
INCIDENTS = "incidents_master"
FINANCIAL = "financial_impact"
MARKET = "market_impact"
FEEDS = (INCIDENTS, FINANCIAL, MARKET)

# Column order of the incidents feed (32 columns).
INCIDENT_COLUMNS = [
    "incident_id", "company_name", "company_revenue_usd", "country_hq",
    "industry_primary", "industry_secondary", "employee_count",
    "is_public_company", "stock_ticker", "incident_date",
    "incident_date_estimated", "discovery_date", "disclosure_date",
    "attack_vector_primary", "attack_vector_secondary", "attack_chain",
    "attributed_group", "attribution_confidence", "data_compromised_records",
    "data_type", "systems_affected", "downtime_hours", "data_source_primary",
    "data_source_secondary", "data_source_type", "confidence_tier",
    "quality_score", "quality_grade", "review_flag", "notes", "created_at",
    "updated_at",
]

# Column order of the financial-impact feed (19 columns).
FINANCIAL_COLUMNS = [
    "incident_id", "direct_loss_usd", "direct_loss_method",
    "ransom_demanded_usd", "ransom_paid_usd", "ransom_source",
    "recovery_cost_usd", "legal_fees_usd", "regulatory_fine_usd",
    "insurance_payout_usd", "total_loss_usd", "total_loss_method",
    "total_loss_lower_bound", "total_loss_upper_bound",
    "inflation_adjusted_usd", "cpi_index_used", "notes", "created_at",
    "updated_at",
]

# Column order of the market-impact feed (31 columns).
MARKET_COLUMNS = [
    "incident_id", "stock_ticker", "price_7d_before", "price_disclosure_day",
    "price_1d_after", "price_7d_after", "price_30d_after",
    "volume_avg_30d_baseline", "volume_disclosure_day", "sector_index",
    "sector_return_same_period", "abnormal_return_1d", "abnormal_return_7d",
    "abnormal_return_30d", "car_neg1_to_pos1", "car_0_to_7", "car_0_to_30",
    "car_0_to_90", "t_statistic_1d", "p_value_1d", "t_statistic_30d",
    "p_value_30d", "earnings_announcement_within_7d",
    "market_cap_at_disclosure", "volume_ratio_disclosure",
    "pre_incident_volatility_30d", "post_incident_volatility_30d",
    "days_to_price_recovery", "notes", "created_at", "updated_at",
]

FEED_COLUMNS = {
    INCIDENTS: INCIDENT_COLUMNS,
    FINANCIAL: FINANCIAL_COLUMNS,
    MARKET: MARKET_COLUMNS,
}

# Columns that the bulk Bronze load parses into timestamps.
FEED_TIME_COLUMNS = {
    INCIDENTS: ["incident_date", "discovery_date", "disclosure_date", "created_at", "updated_at"],
    FINANCIAL: ["created_at", "updated_at"],
    MARKET: ["created_at", "updated_at"],
}


def text_schema(columns: list[str]) -> StructType:
    """All-string schema in feed order: how a raw CSV file is read."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def bronze_schema(feed: str) -> StructType:
    """Declared Bronze schema: field text, with the record times parsed."""
    times = set(FEED_TIME_COLUMNS[feed])
    return StructType([
        StructField(c, TimestampType() if c in times else StringType(), True)
        for c in FEED_COLUMNS[feed]
    ])


# The ingestion audit log, one row per processed storage notice.
INGESTION_LOG_SCHEMA = StructType([
    StructField("message_id", LongType(), True),
    StructField("log_id", StringType(), True),
    StructField("file_name", StringType(), True),
    StructField("bucket_name", StringType(), True),
    StructField("target_table", StringType(), True),
    StructField("rows_loaded", LongType(), True),
    StructField("status", StringType(), True),
    StructField("error_message", StringType(), True),
    StructField("pipeline", StringType(), True),
    StructField("run_id", StringType(), True),
    StructField("step", StringType(), True),
    StructField("loaded_at", TimestampType(), True),
])
