"""Entry points: one function per published query, taking ``(spark, root)``.

``root`` is a folder holding the feed tables (see
:mod:`incident_lakehouse.sources.feeds`).  Every function reads whole tables and
returns a DataFrame; jobs that build a layer table also store it in the
session's :class:`~incident_lakehouse.plans.publish.Warehouse` and return the
stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import analytics, bronze, companies, detection, gold, incident_store, incidents, losses, orphans, quality, refresh, silver, stable_keys, summaries
from .plans.dimensions import build_dimensions
from .plans.publish import GOLD, SILVER, Warehouse
from .plans.warehouse import Build
from .schemas import FINANCIAL, INCIDENTS, MARKET
from .session import prepare_session, scratch_path
from .sources import notices
from .sources.feeds import (
    FILE_NOTICES,
    INCIDENT_FEED,
    INCIDENT_UPDATES,
    LANDED_FILES,
    LOSS_FEED,
    MARKET_FEED,
    Feeds,
    read_feeds,
    read_table,
    table_path,
)
from .streaming import ingest, landing, quarantine, running_kpis, silver_stream


def _build(spark: SparkSession, root: str) -> Build:
    return Build(read_feeds(spark, root))


def _view(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).reporting_rows


# Silver -------------------------------------------------------------------

def silver_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Clean incident records into the Silver incidents table and return it."""
    return Warehouse.of(spark).publish(_build(spark, root).silver_incidents, SILVER, "incidents_master_clean")


def silver_losses(spark: SparkSession, root: str) -> DataFrame:
    """Clean financial-impact records into the Silver losses table and return it."""
    return Warehouse.of(spark).publish(_build(spark, root).silver_losses, SILVER, "financial_impact_clean")


def silver_market(spark: SparkSession, root: str) -> DataFrame:
    """Clean market records into the Silver market table and return it."""
    return Warehouse.of(spark).publish(_build(spark, root).silver_market, SILVER, "market_impact_clean")


# Gold ---------------------------------------------------------------------

def _publish_dim(spark: SparkSession, root: str, attr: str) -> DataFrame:
    dim = getattr(build_dimensions(_build(spark, root).silver_incidents), attr)
    return Warehouse.of(spark).publish(dim.df, GOLD, dim.name)


def dim_date_build(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of every incident, discovery and disclosure date seen."""
    return _publish_dim(spark, root, "date")


def dim_company_build(spark: SparkSession, root: str) -> DataFrame:
    """Company dimension with revenue and headcount bands and dense keys."""
    return _publish_dim(spark, root, "company")


def dim_country_build(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension with dense keys."""
    return _publish_dim(spark, root, "country")


def dim_industry_build(spark: SparkSession, root: str) -> DataFrame:
    """Industry dimension of primary and secondary industry pairs."""
    return _publish_dim(spark, root, "industry")


def dim_attack_build(spark: SparkSession, root: str) -> DataFrame:
    """Attack dimension of vectors, chain and attribution."""
    return _publish_dim(spark, root, "attack")


def dim_source_quality_build(spark: SparkSession, root: str) -> DataFrame:
    """Source-quality dimension, numbered in parallel when large."""
    return _publish_dim(spark, root, "source_quality")


def severity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Incident flags and loss, breach and overall severity bands."""
    b = _build(spark, root)
    return gold.severity_rows(b.silver_incidents, b.silver_losses)


def fact_incident_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the incident fact against this build's dimensions and store it."""
    return Warehouse.of(spark).publish(_build(spark, root).fact, GOLD, "fact_cyber_incident")


def reporting_view_build(spark: SparkSession, root: str) -> DataFrame:
    """The 76-column reporting view of one consistent Gold build."""
    return _build(spark, root).reporting_view


# Analyses -------------------------------------------------------------------

def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    return analytics.kpi_overview(_view(spark, root))


def industry_comparison(spark: SparkSession, root: str) -> DataFrame:
    return analytics.industry_comparison(_view(spark, root))


def severity_analysis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.severity_analysis(_view(spark, root))


def incident_trend_yearly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.incident_trend(_view(spark, root), "year")


def incident_trend_quarterly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.incident_trend(_view(spark, root), "quarter")


def incident_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.incident_trend(_view(spark, root), "month")


def filtered_kpi_overview(spark: SparkSession, root: str, **filters) -> DataFrame:
    """KPIs after optional filters (industries, countries, attack_vectors, date_from, date_to)."""
    return analytics.filtered_kpi_overview(_view(spark, root), **filters)


def top_industries_by_loss(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return analytics.top_industries_by_loss(_view(spark, root), k)


def top_companies_by_loss(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return analytics.top_companies_by_loss(_view(spark, root), k)


def public_vs_private(spark: SparkSession, root: str) -> DataFrame:
    return analytics.public_vs_private(_view(spark, root))


def repeat_victim_companies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_victim_companies(_view(spark, root))


def threat_group_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.threat_group_activity(_view(spark, root))


def loss_growth_by_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loss_growth_by_year(_view(spark, root))


def cumulative_loss_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cumulative_loss_by_month(_view(spark, root))


def weekday_incident_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekday_incident_profile(_view(spark, root))


def insurance_coverage_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return analytics.insurance_coverage_by_industry(_view(spark, root))


def detection_timeline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.detection_timeline(_view(spark, root))


def disclosure_delay(spark: SparkSession, root: str) -> DataFrame:
    return analytics.disclosure_delay(_view(spark, root))


def market_reaction(spark: SparkSession, root: str) -> DataFrame:
    return analytics.market_reaction(_view(spark, root))


def return_horizons(spark: SparkSession, root: str) -> DataFrame:
    return analytics.return_horizons(_view(spark, root))


def country_comparison(spark: SparkSession, root: str) -> DataFrame:
    return analytics.country_comparison(_view(spark, root))


def attack_vector_analysis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.attack_vector_analysis(_view(spark, root))


def loss_component_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loss_component_breakdown(_view(spark, root))


def ransom_analysis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ransom_analysis(_view(spark, root))


def breach_size_analysis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.breach_size_analysis(_view(spark, root))


def inflation_adjusted_loss_by_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.inflation_adjusted_loss_by_year(_view(spark, root))


def severity_by_attack_vector(spark: SparkSession, root: str) -> DataFrame:
    return analytics.severity_by_attack_vector(_view(spark, root))


def discovery_to_disclosure_gap(spark: SparkSession, root: str) -> DataFrame:
    return analytics.discovery_to_disclosure_gap(_view(spark, root))


def industry_country_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.industry_country_rollup(_view(spark, root))


def source_quality_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.source_quality_distribution(_view(spark, root))


def price_recovery_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_recovery_distribution(_view(spark, root))


def approx_detection_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_detection_quantiles(_view(spark, root))


def approx_loss_quantiles_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_loss_quantiles_by_industry(_view(spark, root))


def approx_distinct_companies_by_industry(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.approx_distinct_companies_by_industry(b.silver_incidents, b.silver_losses)


def data_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return analytics.data_type_breakdown(_build(spark, root).silver_incidents)


def significant_market_reactions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.significant_market_reactions(_build(spark, root).silver_market)


def earnings_confounded_reactions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.earnings_confounded_reactions(_build(spark, root).silver_market)


def volatility_shift_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return analytics.volatility_shift_by_sector(_build(spark, root).silver_market)


def undiscovered_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    return detection.undiscovered_share(_build(spark, root).silver_incidents)


def rolling_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store monthly summaries of each industry; return those of the twelve months up to each one."""
    stored = Warehouse.of(spark).publish(summaries.monthly_summaries(_view(spark, root)), GOLD, "monthly_summary")
    return summaries.rolling_summary(stored)


# Quality and integrity -----------------------------------------------------

def _raw_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    feeds = read_feeds(spark, root)
    return {INCIDENTS: feeds.incidents, FINANCIAL: feeds.losses, MARKET: feeds.market}


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.cast_failure_report(_raw_feeds(spark, root))


def frequent_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Values that cleaning most often fails to read, for the feeds' owners to mend."""
    return quality.frequent_cast_failures(_raw_feeds(spark, root))


def loss_quality_flags_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.loss_quality_flags_summary(_build(spark, root).silver_losses)


def duplicate_incident_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_incident_ids(_raw_feeds(spark, root))


def orphan_impact_rows(spark: SparkSession, root: str) -> DataFrame:
    feeds = _raw_feeds(spark, root)
    return quality.orphan_impact_rows(feeds[INCIDENTS], {FINANCIAL: feeds[FINANCIAL], MARKET: feeds[MARKET]})


def orphan_id_links(spark: SparkSession, root: str) -> DataFrame:
    """Incidents that orphaned loss and market records most likely belong to, by ids at most one edit apart."""
    return orphans.orphan_links(orphan_impact_rows(spark, root), _build(spark, root).silver_incidents)


def company_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_flag_conflicts(_build(spark, root).silver_incidents)


def fact_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.fact_fanout_report(b.fact, b.silver_incidents, b.silver_losses, b.silver_market)


def fact_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.fact_key_integrity(b.fact, b.dimensions)


def incident_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest version per incident id, merged into a current-state table that starts empty."""
    return quality.merge_delivery(_fresh_warehouse(spark), _build(spark, root).silver_incidents).drop("change")


def incident_merge_increment(spark: SparkSession, root: str) -> DataFrame:
    """Merge the later delivery of incident records into the stored current state; say what changed."""
    warehouse = _fresh_warehouse(spark)
    quality.merge_delivery(warehouse, _build(spark, root).silver_incidents)
    return quality.merge_delivery(warehouse, silver.silver_incidents(read_table(spark, root, INCIDENT_UPDATES))).drop("versions")


def gold_change_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored fact at incident grain up to date with later records and all announced files."""
    warehouse = _fresh_warehouse(spark)
    b = _build(spark, root)
    incident_store.apply_delivery(warehouse, b.silver_incidents, b.silver_losses, b.silver_market)
    ingest_announced(spark, root, warehouse)
    landed = Build(Feeds(*[ingest.read_bronze(spark, feed) for feed in (INCIDENTS, FINANCIAL, MARKET)]))
    updates = silver.silver_incidents(read_table(spark, root, INCIDENT_UPDATES))
    return incident_store.apply_delivery(
        warehouse, landed.silver_incidents.unionByName(updates), landed.silver_losses, landed.silver_market)


def incident_grain_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident, from the latest record of each feed."""
    b = _build(spark, root)
    return incidents.incident_grain_fact(b.silver_incidents, b.silver_losses, b.silver_market)


def attack_step_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Which attack step follows which, in how many incidents."""
    return incidents.attack_step_transitions(_build(spark, root).silver_incidents)


def company_master_build(spark: SparkSession, root: str) -> DataFrame:
    """One master record per company, from all spellings of its name."""
    return Warehouse.of(spark).publish(companies.company_master(_build(spark, root).silver_incidents), GOLD, "company_master")


# Full refresh and stable keys ---------------------------------------------------

def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild Silver and one Gold build; return the reporting view over the stored build."""
    return refresh.full_refresh(spark, read_feeds(spark, root), Warehouse.of(spark)).view


def stable_key_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Keys of all dimension members after two builds, of which the second has later records as well.

    Members of the first build keep their keys in the second, which numbers only new ones.
    """
    warehouse = _fresh_warehouse(spark)
    records = read_feeds(spark, root).incidents
    first = stable_keys.stable_dimensions(warehouse, silver.silver_incidents(records))
    since = stable_keys.register_versions(warehouse, first)
    later = records.unionByName(read_table(spark, root, INCIDENT_UPDATES))
    return stable_keys.member_keys(stable_keys.stable_dimensions(warehouse, silver.silver_incidents(later)), since)


# Losses over time, and missing ones ---------------------------------------------------

def loss_development_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Known losses of each incident year, as of the end of every year since."""
    b = _build(spark, root)
    return losses.loss_development(b.silver_incidents, b.silver_losses)


def missing_loss_estimates(spark: SparkSession, root: str) -> DataFrame:
    """An estimated total beside the stated one, for every loss record."""
    return losses.estimate_losses(_build(spark, root).silver_losses)


# Bronze text repair ----------------------------------------------------------------

def repair_text_lossy(spark: SparkSession, root: str) -> DataFrame:
    """Attack chains before and after the lossy encoding repair."""
    return bronze.lossy_repair_report(read_feeds(spark, root).incidents)


# Notices -------------------------------------------------------------------------

def _notices(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return notices.decode_notices(read_table(spark, root, FILE_NOTICES))


def decode_notices(spark: SparkSession, root: str) -> DataFrame:
    return _notices(spark, root)


def route_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return notices.route_arrivals(_notices(spark, root))


def late_notice_report(spark: SparkSession, root: str) -> DataFrame:
    return notices.late_notices(_notices(spark, root), read_table(spark, root, LANDED_FILES))


# Landed files ----------------------------------------------------------------------

def validate_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Check every landed CSV file against its feed's layout."""
    prepare_session(spark)
    return landing.validate_landed(read_table(spark, root, LANDED_FILES))


def _landing_target(spark: SparkSession, root: str, warehouse: Warehouse) -> ingest.IngestionTarget:
    return ingest.IngestionTarget(lambda: read_table(spark, root, LANDED_FILES), table_path(root, LANDED_FILES), warehouse)


def ingest_announced(spark: SparkSession, root: str, warehouse: Warehouse) -> None:
    """Drain the stream of notices once, loading the files they announce into the Bronze tables."""
    prepare_session(spark)
    stream = _feed_stream(spark, root, FILE_NOTICES)
    target = _landing_target(spark, root, warehouse)
    ingest.start_ingestion(stream, target, scratch_path(spark, "ingest_checkpoint")).awaitTermination()


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse of this run alone: its tables start empty and take over the layer's names."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def stream_ingest_files(spark: SparkSession, root: str) -> DataFrame:
    """Load each announced file into its Bronze table, all or nothing; return the ingestion log."""
    ingest_announced(spark, root, _fresh_warehouse(spark))
    return ingest.read_ingestion_log(spark)


def ingestion_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of incremental loading per target table and status."""
    return ingest.ingestion_summary(stream_ingest_files(spark, root))


def bronze_log_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Check that Bronze holds exactly the records that the ingestion log reports as loaded."""
    ingest_announced(spark, root, _fresh_warehouse(spark))
    return ingest.reconcile(read_table(spark, root, LANDED_FILES))


def landing_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed files that no notice ever announced."""
    prepare_session(spark)
    return ingest.backfill(read_table(spark, root, FILE_NOTICES), _landing_target(spark, root, _fresh_warehouse(spark)))


def bad_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store the bad records of landed files, load files mended since the last run; the faults still open."""
    target = _landing_target(spark, root, Warehouse.of(spark))
    quarantine.review_landed(target)
    return quarantine.open_faults(target)


# Streaming -------------------------------------------------------------------------

def _feed_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    schema = read_table(spark, root, table).schema
    return silver_stream.read_table_stream(spark, table_path(root, table), schema)


def stream_silver_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Clean the incidents feed as a stream into Silver; return Silver once drained."""
    prepare_session(spark)
    work = scratch_path(spark, "stream_silver")
    query = silver_stream.start_silver_incidents(
        _feed_stream(spark, root, INCIDENT_FEED), f"{work}/silver", f"{work}/checkpoint")
    query.awaitTermination()
    return silver_stream.read_silver(spark, f"{work}/silver")


def stream_running_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs maintained from the three feed streams; the latest result row."""
    prepare_session(spark)
    work = scratch_path(spark, "running_kpis")
    query = running_kpis.start_running_kpis(
        _feed_stream(spark, root, INCIDENT_FEED), _feed_stream(spark, root, LOSS_FEED),
        _feed_stream(spark, root, MARKET_FEED), f"{work}/kpis", f"{work}/checkpoint")
    query.awaitTermination()
    return running_kpis.latest_kpis(spark, f"{work}/kpis")
