"""Gold fact and the flat reporting view.

The fact keeps every Silver incident row and attaches the financial and market
rows of the same ``incident_id`` (left outer: duplicates multiply, NULL ids
never match, orphans vanish), then the surrogate key of each dimension.

Plan shape:

* The two ``incident_id`` joins share one shuffle: the incidents are hash
  partitioned once and the market join reuses that partitioning.  Rows with a
  NULL id can never match, so they are spread over partitions by a
  deterministic salt instead of piling into the partition of NULL.
* Keys are looked up before duplicates multiply the rows.  The company, attack and
  source-quality dimensions can be nearly as large as the incidents, so their lookups
  would shuffle whole rows; instead each gets rows of a number and a digest of the
  attributes in question, and the keys found return to the incidents by that number.
* Spark picks the join of each dimension lookup (:mod:`incident_lakehouse.operators.lookup`).
* The reporting view's descriptive columns equal the attributes that the key
  lookups matched (a key resolves exactly when the member equals the row's
  attributes), so the view is projected from the same rows that produce the
  fact instead of joining the fact back to every dimension.  Only the company
  lookup changes rows (a NULL and a false public flag both match, doubling the
  row).  It needs no more than the few companies that have both.
  :func:`star_reporting_view` is the literal star join; tests hold the two equal.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.cleaning import ref
from ..functions.dates import date_key_sql
from ..operators.lookup import lookup_key, lookup_key_by_digest
from ..session import materialize
from .dimensions import (
    ATTACK_ATTRIBUTES,
    COMPANY_ATTRIBUTES,
    DATE_ROLES,
    INDUSTRY_ATTRIBUTES,
    SOURCE_QUALITY_ATTRIBUTES,
    Dimensions,
    Dimension,
    any_present,
)
from .silver import loaded_at

# Incident measures copied into the fact.
INCIDENT_MEASURES = ["company_revenue_usd", "employee_count", "data_compromised_records", "downtime_hours"]

# Financial measures copied into the fact.
LOSS_MEASURES = [
    "direct_loss_usd", "ransom_demanded_usd", "ransom_paid_usd", "recovery_cost_usd",
    "legal_fees_usd", "regulatory_fine_usd", "insurance_payout_usd", "total_loss_usd",
    "total_loss_lower_bound", "total_loss_upper_bound", "inflation_adjusted_usd",
]

# Market measures copied into the fact.
MARKET_MEASURES = [
    "price_7d_before", "price_disclosure_day", "price_1d_after", "price_7d_after",
    "price_30d_after", "abnormal_return_1d", "abnormal_return_7d", "abnormal_return_30d",
    "car_neg1_to_pos1", "car_0_to_7", "car_0_to_30", "car_0_to_90",
    "days_to_price_recovery", "pct_change_disclosure_to_1d",
]

KEY_COLUMNS = [
    "incident_date_key", "discovery_date_key", "disclosure_date_key", "company_key",
    "industry_key", "country_key", "attack_key", "source_quality_key",
]

# Fact columns in published order (50).
FACT_COLUMNS = (
    ["incident_id"] + KEY_COLUMNS + INCIDENT_MEASURES + LOSS_MEASURES + MARKET_MEASURES
    + ["days_to_discovery", "days_to_disclosure", "is_public_company", "has_financial_impact",
       "has_market_impact", "is_ransom_case", "is_data_breach", "is_operational_disruption",
       "loss_severity_band", "record_breach_band", "severity_band", "gold_loaded_at"]
)

# Reporting view columns in published order (76), before the technical keys.
VIEW_DESCRIPTIVE_COLUMNS = [
    "incident_id", "company_name", "stock_ticker", "country_hq", "industry_primary",
    "industry_secondary", "attack_vector_primary", "attack_vector_secondary",
    "attributed_group", "attribution_confidence", "incident_date", "incident_year",
    "incident_quarter", "incident_month", "incident_month_name", "incident_week_of_year",
    "incident_day_name", "discovery_date", "disclosure_date", "company_is_public_company",
    "revenue_band", "employee_size_band", "attack_chain", "data_source_type",
    "confidence_tier", "quality_score", "quality_grade", "review_flag", "severity_band",
    "loss_severity_band", "record_breach_band", "has_financial_impact", "has_market_impact",
    "is_ransom_case", "is_data_breach", "is_operational_disruption", "days_to_discovery",
    "days_to_disclosure",
] + INCIDENT_MEASURES + LOSS_MEASURES + MARKET_MEASURES
VIEW_COLUMNS = VIEW_DESCRIPTIVE_COLUMNS + KEY_COLUMNS + ["gold_loaded_at"]

# Silver incident columns that Gold reads.
INCIDENT_INPUT = [
    "incident_id", "company_name", "stock_ticker", "is_public_company", "country_hq",
    "incident_date", "discovery_date", "disclosure_date",
    *INDUSTRY_ATTRIBUTES, *ATTACK_ATTRIBUTES, *SOURCE_QUALITY_ATTRIBUTES, *INCIDENT_MEASURES,
]

# Number of a stored incident row.
ROW = "_row"

# Buckets over which rows with a NULL incident id are spread.
NULL_ID_SPREAD = 256


def _null_id_salt(columns: list[str]) -> Column:
    """0 for a real id; a content hash bucket for a NULL id, which never matches."""
    return (
        F.when(F.col("incident_id").isNull(),
               F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(NULL_ID_SPREAD)))
        .otherwise(F.lit(0))
        .cast("int")
    )


def _matching_salt() -> Column:
    """0 for every row with an id, written so the optimizer cannot fold it to a literal.

    A literal salt on this side would be propagated into the join condition,
    leaving ``incident_id`` as the only hash key and the NULL-id rows in one
    partition again.
    """
    return (F.length(F.col("incident_id")) * F.lit(0)).cast("int")


def impact_rows(incidents: DataFrame, losses: DataFrame, market: DataFrame) -> DataFrame:
    """Every incident row with each financial and market row of its id (left outer)."""
    numbered = ROW in incidents.columns
    i = (incidents if numbered else incidents.select(*INCIDENT_INPUT)).withColumn("_salt", _null_id_salt([ROW] if numbered else INCIDENT_INPUT)).drop(ROW)
    f = (losses.where(F.col("incident_id").isNotNull())
         .select("incident_id", *LOSS_MEASURES, _matching_salt().alias("_salt"), F.lit(True).alias("_has_f")))
    m = (market.where(F.col("incident_id").isNotNull())
         .select("incident_id", *MARKET_MEASURES, _matching_salt().alias("_salt"), F.lit(True).alias("_has_m")))
    joined = i.join(f, ["incident_id", "_salt"], "left").join(m, ["incident_id", "_salt"], "left")
    return joined.drop("_salt").withColumns({
        "has_financial_impact": F.coalesce(F.col("_has_f"), F.lit(False)),
        "has_market_impact": F.coalesce(F.col("_has_m"), F.lit(False)),
    }).drop("_has_f", "_has_m")


_COMPANY = {"_name": "company_name", "_ticker": "coalesce(stock_ticker, '')", "_revenue": "revenue_band", "_size": "employee_size_band"}


def split_companies(rows: DataFrame) -> DataFrame:
    """Companies that occur without a public flag and with a false one, by name, ticker and bands.

    The lookup reads a NULL flag as false, so their rows match both members.  Such
    companies are few; they are stored, so that Spark knows how few when it plans the join.
    """
    named = rows.where("company_name IS NOT NULL AND is_public_company IS NOT TRUE").selectExpr(
        *[f"{sql} AS {name}" for name, sql in _COMPANY.items()], "is_public_company IS NULL AS _unknown")
    both = named.groupBy(*_COMPANY).agg(F.min("_unknown").alias("_some_known"), F.max("_unknown").alias("_some_unknown"))
    return materialize(both.where("_some_unknown AND NOT _some_known").select(*_COMPANY), "split_companies")


def attach_company(rows: DataFrame, split: DataFrame) -> DataFrame:
    """Add the company member that each row matches, as ``member_*`` columns.

    A member has the row's own attributes.  Only a row of a ``split`` company
    without a true flag matches two, and doubles.  Nameless rows have no member.
    """
    # Rows without a company name never match; a content-hash salt spreads them.
    content = [F.col(c) for c in INCIDENT_INPUT if c in rows.columns]
    salt = (F.when(F.col("company_name").isNull(), F.pmod(F.xxhash64(*content), F.lit(NULL_ID_SPREAD)))
            .otherwise(F.lit(0)).cast("int"))
    banded = rows.withColumns({"revenue_band": bands.revenue_band("company_revenue_usd"), "employee_size_band": bands.employee_size_band("employee_count")})
    keyed = banded.selectExpr("*", *[f"{sql} AS {name}" for name, sql in _COMPANY.items()]).withColumn("_company_salt", salt)
    others = split.select("*", (F.length("_name") * F.lit(0)).cast("int").alias("_company_salt"), F.lit(True).alias("_split"))
    flag = F.col("is_public_company")
    flags = F.when(F.col("_split") & ~F.coalesce(flag, F.lit(False)), F.array(F.lit(None).cast("boolean"), F.lit(False))).otherwise(F.array(flag))
    matched = keyed.join(others, [*_COMPANY, "_company_salt"], "left").withColumn("member_is_public_company", F.explode(flags))
    named = F.col("company_name").isNotNull()
    return matched.withColumns({"member_company_name": F.col("company_name"), **{
        f"member_{c}": F.when(named, F.col(c)) for c in ("stock_ticker", "revenue_band", "employee_size_band")},
        "member_is_public_company": F.when(named, F.col("member_is_public_company")),
    }).drop(*_COMPANY, "_company_salt", "_split", "revenue_band", "employee_size_band")


def number_rows(incidents: DataFrame) -> DataFrame:
    """The incident columns that Gold reads, stored once with a number for each row."""
    return materialize(incidents.select(*INCIDENT_INPUT, F.monotonically_increasing_id().alias(ROW)), "gold_input")


def attach_keys(incidents: DataFrame, dims: Dimensions) -> DataFrame:
    """Add the matched company member and the key of each dimension to rows of :func:`number_rows`."""
    company = [f"member_{c}" for c in COMPANY_ATTRIBUTES]
    named = incidents.where("company_name IS NOT NULL").select(
        ROW, "company_name", "stock_ticker", "is_public_company", "company_revenue_usd", "employee_count")
    members = dims.company.df.select("company_key", *[F.col(c).alias(f"member_{c}") for c in COMPANY_ATTRIBUTES])
    matched = attach_company(named, split_companies(dims.company.df)).select(ROW, *company, F.col("member_is_public_company").alias("_flag"))
    found = [lookup_key_by_digest(matched, members, "company_key", company).withColumnRenamed("_flag", "member_is_public_company")]
    for dim in (dims.attack, dims.source_quality):
        present = incidents.where(any_present(dim.attributes)).select(ROW, *dim.attributes)
        found.append(lookup_key_by_digest(present, dim.df, dim.key, dim.attributes))
    # Countries and industries are few: with their keys found first, a fact's rows move without the names.
    rows = lookup_key(incidents, dims.country.df, "country_key", ["country_hq"], null_safe=False)
    rows = lookup_key(rows, dims.industry.df, "industry_key", list(INDUSTRY_ATTRIBUTES))
    rows = reduce(lambda left, keys: left.join(keys, ROW, "left"), found, rows)
    is_named = F.col("company_name").isNotNull()
    return rows.withColumns({
        "member_company_name": F.col("company_name"),
        "member_stock_ticker": F.when(is_named, F.col("stock_ticker")),
        "member_revenue_band": F.when(is_named, bands.revenue_band("company_revenue_usd")),
        "member_employee_size_band": F.when(is_named, bands.employee_size_band("employee_count")),
    })


def derive_measures(rows: DataFrame, at: Column | None = None) -> DataFrame:
    loss, records, hours = ref("total_loss_usd"), ref("data_compromised_records"), ref("downtime_hours")
    d_inc, d_dis, d_dcl = ref("incident_date"), ref("discovery_date"), ref("disclosure_date")
    sql = {
        "incident_date_key": date_key_sql(d_inc),
        "discovery_date_key": date_key_sql(d_dis),
        "disclosure_date_key": date_key_sql(d_dcl),
        "days_to_discovery": f"CAST(datediff({d_dis}, {d_inc}) AS BIGINT)",
        "days_to_disclosure": f"CAST(datediff({d_dcl}, {d_inc}) AS BIGINT)",
        "is_ransom_case": bands.is_ransom_case_sql(ref("ransom_demanded_usd"), ref("ransom_paid_usd")),
        "is_data_breach": bands.is_data_breach_sql(records),
        "is_operational_disruption": bands.is_operational_disruption_sql(hours),
        "loss_severity_band": bands.loss_severity_band_sql(loss),
        "record_breach_band": bands.record_breach_band_sql(records),
        "severity_band": bands.severity_band_sql(loss, records, hours),
    }
    return rows.selectExpr("*", *[f"{expr} AS {name}" for name, expr in sql.items()]) \
        .withColumn("gold_loaded_at", loaded_at(at))


def gold_rows(
    incidents: DataFrame,
    losses: DataFrame,
    market: DataFrame,
    dims: Dimensions | None = None,
    at: Column | None = None,
) -> DataFrame:
    """Rows at fact grain with Silver attributes, matched company and, given dims, keys."""
    if dims is not None:
        numbered = incidents if ROW in incidents.columns else number_rows(incidents)
        return derive_measures(impact_rows(attach_keys(numbered, dims), losses, market), at)
    companies = incidents.select(
        "company_name", "stock_ticker", "is_public_company", bands.revenue_band("company_revenue_usd").alias("revenue_band"),
        bands.employee_size_band("employee_count").alias("employee_size_band"))
    return derive_measures(attach_company(impact_rows(incidents, losses, market), split_companies(companies)), at)


def fact_cyber_incident(rows: DataFrame) -> DataFrame:
    """The 50-column fact from :func:`gold_rows` built with dimensions."""
    return rows.select(*FACT_COLUMNS)


# Reporting view columns that are not copied as they are, as SQL over the gold rows.
_VIEW_SQL = {
    "company_name": "member_company_name",
    "stock_ticker": "member_stock_ticker",
    "company_is_public_company": "member_is_public_company",
    "revenue_band": "member_revenue_band",
    "employee_size_band": "member_employee_size_band",
    "incident_year": "CAST(year(incident_date) AS BIGINT)",
    "incident_quarter": "CAST(quarter(incident_date) AS BIGINT)",
    "incident_month": "CAST(month(incident_date) AS BIGINT)",
    "incident_month_name": "date_format(incident_date, 'MMMM')",
    "incident_week_of_year": "CAST(weekofyear(incident_date) AS BIGINT)",
    "incident_day_name": "date_format(incident_date, 'EEEE')",
    # A dimension stores one zero for 0.0 and -0.0.
    "quality_score": "CASE WHEN quality_score = 0.0D THEN 0.0D ELSE quality_score END",
}


def _view_descriptive() -> list[str]:
    return [f"{_VIEW_SQL.get(c, ref(c))} AS {c}" for c in VIEW_DESCRIPTIVE_COLUMNS]


def reporting_view(rows: DataFrame, *also: str) -> DataFrame:
    """The 76-column reporting view from :func:`gold_rows` built with dimensions, and columns that are wanted ``also``."""
    return rows.selectExpr(*_view_descriptive(), *KEY_COLUMNS, "gold_loaded_at", *also)


def reporting_rows(
    incidents: DataFrame, losses: DataFrame, market: DataFrame, at: Column | None = None
) -> DataFrame:
    """The reporting view's rows without the surrogate keys, for analyses.

    Needs no keyed dimension, so the whole plan stays lazy: one job computes an
    analysis from the feeds.  Rows and every non-key column equal
    :func:`reporting_view`.
    """
    rows = gold_rows(incidents, losses, market, None, at)
    return rows.selectExpr(*_view_descriptive(), "gold_loaded_at")


#: View names of attributes that are called otherwise in their dimension.
_MEMBER_NAMES = {"is_public_company": "company_is_public_company"}
_DATE_NAMES = {"full_date": "incident_date", "year_num": "incident_year", "quarter_num": "incident_quarter", "month_num": "incident_month",
               "month_name": "incident_month_name", "week_of_year": "incident_week_of_year", "day_name": "incident_day_name"}


def star_view_sql(fact: str, dims: Dimensions, table: Callable[[Dimension], str]) -> str:
    """SQL of the reporting view over a stored fact: each key is replaced by its member's attributes.

    ``fact`` and ``table(dimension)`` name the relations.  Every dimension says
    itself which key and attributes it has.  The fact's own copy of an attribute
    gives way to the member's; dates take part three times.
    """
    source = {c: f"fact.{ref(c)}" for c in FACT_COLUMNS}
    roles = [(dims.date, f"{role}_key", _DATE_NAMES if role == "incident_date" else {"full_date": role})
             for role in DATE_ROLES]
    roles += [(dim, dim.key, {c: _MEMBER_NAMES.get(c, c) for c in dim.attributes})
              for dim in (dims.company, dims.country, dims.industry, dims.attack, dims.source_quality)]
    joins = []
    for dim, key, names in roles:
        member = f"by_{key}"
        joins.append(f"LEFT JOIN {table(dim)} AS {member} ON fact.{key} = {member}.{dim.key}")
        source |= {name: f"{member}.{ref(c)}" for c, name in names.items()}
    columns = ", ".join(f"{source[c]} AS {ref(c)}" for c in VIEW_COLUMNS)
    return " ".join([f"SELECT {columns} FROM {fact} AS fact", *joins])


def star_reporting_view(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The reporting view over a fact and its dimensions, see :func:`star_view_sql`."""
    members = {dim.name: dim.df for dim in dims.all()}
    return fact.sparkSession.sql(star_view_sql("{fact_rows}", dims, lambda dim: f"{{{dim.name}}}"), fact_rows=fact, **members)


def severity_rows(incidents: DataFrame, losses: DataFrame) -> DataFrame:
    """Incident flags and bands from each incident row and its matching loss rows."""
    measures = ["incident_id", "data_compromised_records", "downtime_hours"]
    i = incidents.select(*measures).withColumn("_salt", _null_id_salt(measures))
    f = (losses.where(F.col("incident_id").isNotNull())
         .select("incident_id", "total_loss_usd", "ransom_demanded_usd", "ransom_paid_usd",
                 _matching_salt().alias("_salt")))
    rows = i.join(f, ["incident_id", "_salt"], "left")
    return rows.select(
        "incident_id", "total_loss_usd", "ransom_demanded_usd", "ransom_paid_usd",
        "data_compromised_records", "downtime_hours",
        bands.is_ransom_case("ransom_demanded_usd", "ransom_paid_usd").alias("is_ransom_case"),
        bands.is_data_breach("data_compromised_records").alias("is_data_breach"),
        bands.is_operational_disruption("downtime_hours").alias("is_operational_disruption"),
        bands.loss_severity_band("total_loss_usd").alias("loss_severity_band"),
        bands.record_breach_band("data_compromised_records").alias("record_breach_band"),
        bands.severity_band("total_loss_usd", "data_compromised_records", "downtime_hours").alias("severity_band"),
    )
