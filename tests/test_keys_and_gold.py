"""Dense keys, the fact's fan-out rules and the reporting view's two plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from incident_lakehouse.operators.keys import dense_key
from incident_lakehouse.plans import gold
from incident_lakehouse.plans.dimensions import build_dimensions, dim_industry
from incident_lakehouse.plans.refresh import extend_dimension
from incident_lakehouse.plans.silver import silver_incidents, silver_losses, silver_market
from incident_lakehouse.plans.warehouse import Build
from incident_lakehouse.schemas import FINANCIAL_COLUMNS, INCIDENT_COLUMNS, MARKET_COLUMNS, text_schema
from incident_lakehouse.sources.feeds import read_feeds


def test_parallel_numbering_equals_global_row_number(spark):
    rows = [(f"k{i % 37}", None if i % 5 == 0 else i % 11, float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b int, c double").distinct().repartition(7)
    cols = ["a", "b", "c"]
    parallel = dense_key(df, "k", cols)
    keys = [r.k for r in parallel.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    expected = df.select(F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])).alias("k"), *cols)
    assert sorted(expected.collect()) == sorted(parallel.collect())


def _incident(**values):
    row = {c: None for c in INCIDENT_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in INCIDENT_COLUMNS)


def _loss(**values):
    row = {c: None for c in FINANCIAL_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in FINANCIAL_COLUMNS)


def _market(**values):
    row = {c: None for c in MARKET_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in MARKET_COLUMNS)


def test_industry_keys_null_first(spark):
    rows = [_incident(industry_primary=p, industry_secondary=s) for p, s in
            [(None, "x"), ("a", None), ("a", "x"), (None, None)]]
    inc = silver_incidents(spark.createDataFrame(rows, text_schema(INCIDENT_COLUMNS)))
    got = sorted(tuple(r) for r in dim_industry(inc).df.collect())
    assert got == [(1, None, "x"), (2, "a", None), (3, "a", "x")]


def test_fan_out_orphans_and_blank_ids(spark):
    inc = spark.createDataFrame([
        _incident(incident_id="CYB-1", company_name="Acme", is_public_company="true"),
        _incident(incident_id=" ", company_name="Acme", is_public_company="true"),
    ], text_schema(INCIDENT_COLUMNS))
    loss = spark.createDataFrame([
        _loss(incident_id="CYB-1", total_loss_usd="10"), _loss(incident_id="CYB-1", total_loss_usd="20"),
        _loss(incident_id="CYB-9", total_loss_usd="99"), _loss(incident_id="", total_loss_usd="5"),
    ], text_schema(FINANCIAL_COLUMNS))
    mkt = spark.createDataFrame([_market(incident_id="CYB-1 "), _market(incident_id="CYB-1")],
                                text_schema(MARKET_COLUMNS))
    i, l, m = silver_incidents(inc), silver_losses(loss), silver_market(mkt)
    fact = gold.fact_cyber_incident(gold.gold_rows(i, l, m, build_dimensions(i)))
    rows = fact.select("incident_id", "total_loss_usd", "has_financial_impact", "has_market_impact").collect()
    assert sum(1 for r in rows if r.incident_id == "CYB-1") == 4
    blank = [r for r in rows if r.incident_id is None]
    assert len(blank) == 1 and not blank[0].has_financial_impact and not blank[0].has_market_impact
    assert all(r.total_loss_usd is None or r.total_loss_usd < 99 for r in rows)


def test_null_and_false_flags_double_the_rows(spark):
    inc = spark.createDataFrame([
        _incident(incident_id="CYB-1", company_name="Acme"),
        _incident(incident_id="CYB-2", company_name="Acme", is_public_company="false"),
        _incident(incident_id="CYB-3", is_public_company="true"),
    ], text_schema(INCIDENT_COLUMNS))
    empty_l = spark.createDataFrame([], text_schema(FINANCIAL_COLUMNS))
    empty_m = spark.createDataFrame([], text_schema(MARKET_COLUMNS))
    i = silver_incidents(inc)
    dims = build_dimensions(i)
    assert dims.company.df.count() == 2
    rows = gold.gold_rows(i, silver_losses(empty_l), silver_market(empty_m), dims)
    fact = gold.fact_cyber_incident(rows)
    assert fact.count() == 5
    view = gold.reporting_view(rows)
    nameless = view.where(F.col("incident_id") == "CYB-3").first()
    assert nameless.company_name is None and nameless.company_is_public_company is None
    assert fact.where(F.col("incident_id") == "CYB-3").first().is_public_company is True


def test_fast_view_equals_star_join(spark, small_root):
    build = Build(read_feeds(spark, small_root), at=F.lit(dt.datetime(2024, 1, 1)))
    fast = build.reporting_view
    star = gold.star_reporting_view(build.fact, build.dimensions)
    assert fast.columns == star.columns == gold.VIEW_COLUMNS
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, star.collect()), key=repr)


def test_reporting_rows_equal_view_without_keys(spark, small_root):
    build = Build(read_feeds(spark, small_root), at=F.lit(dt.datetime(2024, 1, 1)))
    cols = [c for c in gold.VIEW_DESCRIPTIVE_COLUMNS]
    a = sorted(map(tuple, build.reporting_rows.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, build.reporting_view.select(*cols).collect()), key=repr)
    assert a == b


def test_extended_dimension_keeps_existing_keys(spark):
    first = spark.createDataFrame([("b",), ("d",)], "x string")
    old = dense_key(first, "k", ["x"])
    later = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), (None,)], "x string")
    new = {r.x: r.k for r in extend_dimension(old, later, "k", ["x"]).collect()}
    assert new["b"] == 1 and new["d"] == 2
    assert sorted(new.values()) == [1, 2, 3, 4, 5]
    assert new[None] < new["a"] < new["c"]
