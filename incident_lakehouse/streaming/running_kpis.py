"""Headline KPIs kept current while the three feeds grow, at a cost that follows each batch.

The KPIs of the reporting view are sums over its rows, and a view row is an
incident row times each matching financial row, market row and company member.
They are kept up by what changes.  The stored state has three levels of sums:

* per incident id: its incident rows by company and public flag, its financial
  rows and its market rows;
* per company and flag: the ids' rows, each weighed by its financial and market rows;
* in total: the companies' rows, those without a public flag or with a false one
  counted twice where a company has both kinds.

A micro-batch adds its rows to the ids that it names.  For these ids alone, the
weighed sums before and after are compared, and the difference goes to their
companies, and from these to the total.  The state is cut into parts by hashes,
so only the parts that a batch touches are read and written, all at once: a
batch that breaks off leaves no trace, and one that is repeated is recognised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import bands
from ..functions.cleaning import clean_text, parse_decimal
from ..plans import silver
from ..plans.publish import GOLD, Warehouse
from ..session import batch_name, materialize, prepare_session

STATE = "running_kpis_state"
#: Parts of the state for ids; as many again are for companies, and one has the total.
PARTS = 32
COMPANY = ["c_name", "c_ticker", "c_rev", "c_emp", "c_flag"]
SUMS = {"rows": "bigint", "dt_sum": "double", "dt_n": "bigint", "loss_sum": "decimal(38,9)", "loss_n": "bigint"}
#: Levels of the state, by ``kind``.
INCIDENT, LOSS, MARKET, OF_COMPANY, TOTAL = "i", "l", "m", "c", "t"


def _incident_parts(incidents: DataFrame) -> DataFrame:
    s = silver.silver_incidents(incidents).select(
        "incident_id", "company_name", "stock_ticker", "is_public_company",
        "company_revenue_usd", "employee_count", "downtime_hours")
    flag = F.col("is_public_company")
    hours = F.col("downtime_hours")
    valid_hours = hours.isNotNull() & ~F.isnan(hours)
    named = F.col("company_name").isNotNull()
    return s.select(
        F.lit(INCIDENT).alias("kind"), "incident_id",
        F.col("company_name").alias("c_name"),
        F.when(named, F.coalesce(F.col("stock_ticker"), F.lit(""))).alias("c_ticker"),
        F.when(named, bands.revenue_band("company_revenue_usd")).alias("c_rev"),
        F.when(named, bands.employee_size_band("employee_count")).alias("c_emp"),
        F.when(~named, F.lit("none")).when(flag, F.lit("true")).when(~flag, F.lit("false"))
        .otherwise(F.lit("null")).alias("c_flag"),
        F.lit(1).cast("long").alias("rows"),
        F.when(valid_hours, hours).otherwise(F.lit(0.0)).alias("dt_sum"),
        valid_hours.cast("long").alias("dt_n"),
        F.lit(0).cast("decimal(38,9)").alias("loss_sum"),
        F.lit(0).cast("long").alias("loss_n"),
    )


def _impact_parts(kind: str, cleaned: DataFrame) -> DataFrame:
    loss = F.col("total_loss_usd") if "total_loss_usd" in cleaned.columns else F.lit(None).cast("decimal(38,9)")
    return cleaned.where(F.col("incident_id").isNotNull()).select(
        F.lit(kind).alias("kind"), "incident_id",
        *[F.lit(None).cast("string").alias(c) for c in COMPANY],
        F.lit(1).cast("long").alias("rows"),
        F.lit(0.0).alias("dt_sum"), F.lit(0).cast("long").alias("dt_n"),
        F.coalesce(loss, F.lit(0)).cast("decimal(38,9)").alias("loss_sum"), loss.isNotNull().cast("long").alias("loss_n"),
    )


def contribution_stream(incidents: DataFrame, losses: DataFrame, market: DataFrame) -> DataFrame:
    """Union of the three feeds, mapped onto one layout of sums."""
    loss_clean = losses.select(clean_text("incident_id").alias("incident_id"),
                               parse_decimal("total_loss_usd").alias("total_loss_usd"))
    market_clean = market.select(clean_text("incident_id").alias("incident_id"))
    return (_incident_parts(incidents)
            .unionByName(_impact_parts(LOSS, loss_clean))
            .unionByName(_impact_parts(MARKET, market_clean)))


def _added(parts: list[DataFrame], *by: str) -> DataFrame:
    """Add up the sums of tables of one layout."""
    return reduce(DataFrame.unionByName, [part.select(*by, *SUMS) for part in parts]).groupBy(*by).agg(*[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()])


def _times(amount: Column, weight: Column) -> Column:
    """An exact product; whole and fractional parts are weighed apart, as one decimal can't hold both factors' digits."""
    whole = F.floor(amount).cast("decimal(29,0)")
    return _plus("decimal(38,9)", whole * weight, F.pmod(amount, F.lit(1).cast("decimal(1,0)")) * weight)


def _plus(kind: str, *columns: Column) -> Column:
    """A sum of up to three columns of one type.  Spark would round a sum of full decimals, so these leave room for it."""
    room = "decimal(36,9)" if kind.startswith("decimal") else kind
    return reduce(lambda a, b: a + b, [c.cast(room) for c in columns]).cast(kind)


def _by_company(ids: DataFrame) -> DataFrame:
    """Per company and flag: the rows of some ids, each weighed by the id's financial and market rows.

    ``ids`` has all stored sums of each id in it.  Rows without an id match nothing, so they weigh one.
    """
    def of(kind: str, column: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col(column))), F.lit(0))

    incident = F.struct(*COMPANY, "rows", "dt_sum", "dt_n")
    per_id = ids.where("incident_id IS NOT NULL").groupBy("incident_id").agg(
        F.collect_list(F.when(F.col("kind") == INCIDENT, incident)).alias("incidents"),  # one entry a company and flag
        of(LOSS, "rows").alias("losses"), of(LOSS, "loss_sum").alias("loss"), of(LOSS, "loss_n").alias("stated"), of(MARKET, "rows").alias("markets"))
    losses, markets = (F.greatest(F.lit(1).cast("long"), F.col(c)) for c in ("losses", "markets"))
    rows = per_id.select(F.inline("incidents"), losses.alias("l"), markets.alias("m"), "loss", "stated").select(
        *COMPANY, "rows", (F.col("dt_sum") * F.col("l") * F.col("m")).alias("dt_sum"), (F.col("dt_n") * F.col("l") * F.col("m")).alias("dt_n"),
        _times(F.col("loss"), (F.col("rows") * F.col("m")).cast("decimal(19,0)")).alias("loss_sum"), (F.col("stated") * F.col("rows") * F.col("m")).alias("loss_n"))
    return _added([rows, ids.where("incident_id IS NULL")], *COMPANY)


def _in_total(companies: DataFrame) -> DataFrame:
    """One row: the sums over companies, whose rows match two members where both kinds of them exist."""
    unsure = F.col("c_flag").isin("null", "false")

    halves = [F.sum(F.when(kind, F.col(c)).otherwise(0)).alias(f"{c}_{half}") for c in SUMS for half, kind in (("sure", ~unsure), ("unsure", unsure))]
    per_company = companies.where(F.col("rows") > 0).groupBy(*COMPANY[:-1]).agg((F.count_if(unsure) > 1).alias("both"), *halves)

    def total(column: str, kind: str) -> Column:
        twice = F.when(F.col("both"), F.col(f"{column}_unsure")).otherwise(0)
        return F.coalesce(F.sum(_plus(kind, F.col(f"{column}_sure"), F.col(f"{column}_unsure"), twice)), F.lit(0)).cast(kind).alias(column)

    return per_company.agg(*[total(c, kind) for c, kind in SUMS.items()])


def _minus(sums: DataFrame) -> DataFrame:
    return sums.withColumns({c: (-F.col(c)).cast(t) for c, t in SUMS.items()})


def apply_batch(warehouse: Warehouse, contributions: DataFrame, batch: str) -> None:
    """Add a batch of :func:`contribution_stream` rows to the stored state, unless it is the last one that was added."""
    spark = warehouse.spark
    totals = _stored(warehouse, {2 * PARTS})
    if totals is not None and totals.first()["incident_id"] == batch:
        return
    # Rows without an id may be many; they are dealt by company.
    id_part, company_part = (F.pmod(hashed, F.lit(PARTS)).cast("int") for hashed in (
        F.when(F.col("incident_id").isNull(), F.xxhash64(*COMPANY)).otherwise(F.xxhash64("incident_id")), F.xxhash64(*COMPANY[:-1])))
    key = ["kind", "incident_id", *COMPANY, "part"]
    new = materialize(_added([contributions.withColumn("part", id_part)], *key), "kpi_batch")
    named = new.select("incident_id").distinct()

    def touched(rows: DataFrame) -> set[int]:
        return {r.part for r in rows.select("part").distinct().collect()}  # at most PARTS numbers

    held = _stored(warehouse, touched(new))
    ids = materialize(_added([new] if held is None else [new, held], *key), "kpi_ids")

    def of_named(rows: DataFrame) -> DataFrame:
        other = named.withColumnRenamed("incident_id", "_id")
        return rows.join(other, rows["incident_id"].eqNullSafe(other["_id"]), "left_semi")

    after = _by_company(of_named(ids))
    before = None if held is None else _minus(_by_company(of_named(held)))
    change = materialize(_added([after] if before is None else [after, before], *COMPANY).withColumn("part", company_part + PARTS), "kpi_change")
    companies_held = _stored(warehouse, touched(change))
    companies = materialize(_added([change] if companies_held is None else [change, companies_held], *COMPANY, "part"), "kpi_companies")
    counted = of_named(ids).where(F.col("kind") == INCIDENT).agg(F.count_distinct("incident_id")).first()[0]
    counted -= 0 if held is None else of_named(held).where(F.col("kind") == INCIDENT).agg(F.count_distinct("incident_id")).first()[0]
    parts = [_in_total(companies)] + ([] if companies_held is None else [_minus(_in_total(companies_held))])
    parts += [] if totals is None else [totals]
    incidents = F.lit(counted + (totals.first()["incidents"] if totals is not None else 0)).cast("long")
    total = _added(parts).select(
        F.lit(TOTAL).alias("kind"), F.lit(batch).alias("incident_id"), *[F.lit(None).cast("string").alias(c) for c in COMPANY], *SUMS,
        F.lit(2 * PARTS).alias("part"), incidents.alias("incidents"))
    by_company = companies.withColumns({"kind": F.lit(OF_COMPANY), "incident_id": F.lit(None).cast("string")})
    state = ids.unionByName(by_company).withColumn("incidents", F.lit(None).cast("long")).unionByName(total)
    warehouse.replace_parts(state.repartition("part"), GOLD, STATE, "part")


def _stored(warehouse: Warehouse, parts: set[int]) -> DataFrame | None:
    """The stored rows of some parts of the state; None if there are none."""
    folders = [path for n, path in warehouse.parts(GOLD, STATE, "part").items() if n in parts]
    return warehouse.spark.read.option("basePath", warehouse.path(GOLD, STATE)).parquet(*folders).drop("version") if folders else None


def start_running_kpis(incidents: DataFrame, losses: DataFrame, market: DataFrame, results_path: str,
                       checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Keep the KPIs below ``results_path`` current with three feed streams."""
    spark = incidents.sparkSession
    warehouse = Warehouse(spark, results_path)

    def add(rows: DataFrame, batch_id: int) -> None:
        prepare_session(spark)
        apply_batch(warehouse, rows, batch_name(spark, batch_id))

    writer = contribution_stream(incidents, losses, market).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def latest_kpis(spark: SparkSession, results_path: str) -> DataFrame:
    """The KPI row after the latest completed micro-batch."""
    totals = _stored(Warehouse(spark, results_path), {2 * PARTS})
    stated = F.col("loss_n") > 0
    return totals.select(
        "incidents", F.when(stated, F.col("loss_sum")).alias("total_loss_usd"),
        F.when(stated, F.col("loss_sum").cast("double") / F.col("loss_n")).alias("avg_loss_usd"),
        F.when(F.col("dt_n") > 0, F.col("dt_sum") / F.col("dt_n")).alias("avg_downtime_hours"))
