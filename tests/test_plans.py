"""Physical plan shapes: native operators only, pruned scans, no all-pairs joins."""

from __future__ import annotations

import pytest

from incident_lakehouse import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "kpi_overview", "industry_comparison", "attack_vector_analysis", "severity_by_attack_vector",
    "weekday_incident_profile", "industry_country_rollup", "loss_growth_by_year", "top_industries_by_loss",
    "fact_key_integrity", "fact_fanout_report", "duplicate_incident_ids", "orphan_impact_rows",
    "decode_notices", "late_notice_report", "reporting_view_build",
])
def test_plans_use_native_operators_only(spark, small_root, name):
    text = plan_text(getattr(jobs, name)(spark, small_root))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_scan_reads_only_the_columns_in_use(spark, small_root):
    text = plan_text(jobs.kpi_overview(spark, small_root))
    incident_scans = [line for line in text.splitlines() if "incident_feed" in line and "ReadSchema" in line]
    assert incident_scans, text
    for line in incident_scans:
        schema = line.split("ReadSchema:")[1]
        assert "notes" not in schema and "systems_affected" not in schema


def test_dimension_lookups_of_small_dimensions_are_broadcast(spark, small_root):
    text = plan_text(jobs.fact_incident_build(spark, small_root).sparkSession.table("cyber_gold.fact_cyber_incident"))
    assert "Scan" in text
    build_plan = plan_text(jobs.reporting_view_build(spark, small_root))
    assert "BroadcastHashJoin" in build_plan


def test_shuffled_incident_joins_hash_on_the_salt(spark, small_root):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.kpi_overview(spark, small_root)
        text = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    joins = [line for line in text.splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
    assert joins
    assert all("_salt" in line for line in joins), joins


def lookups_of_large_dimensions(spark, small_root) -> list[tuple[str, str]]:
    """Output and types of the rows that look keys up where dimensions are too large to broadcast."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.reporting_view_build(spark, small_root)._jdf.queryExecution().sparkPlan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    joins, nodes = [], [plan]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if "Join" in node.nodeName():
            joins.append((node.leftKeys().mkString(), node.left().output().mkString(","), node.left().schema().simpleString()))
    return [rows for keys, *rows in joins if any(c in keys for c in ("attack_chain", "quality_grade", "member_company_name"))]


def test_lookups_of_large_dimensions_carry_no_measures(spark, small_root):
    """With dimensions too large to broadcast, rows dealt out by attributes hold little else."""
    lookups = [rows for rows, _ in lookups_of_large_dimensions(spark, small_root)]
    assert len(lookups) == 3
    assert not any("total_loss_usd" in rows or "downtime_hours" in rows for rows in lookups)


def test_lookups_of_large_dimensions_carry_no_text(spark, small_root):
    types = [types for _, types in lookups_of_large_dimensions(spark, small_root)]
    assert len(types) == 3 and not any("string" in t for t in types)


def test_lookups_by_digest_find_the_same_keys(spark):
    from incident_lakehouse.operators.lookup import lookup_key, lookup_key_by_digest

    values = [("a", None, 0.0), (None, "a", 0.0), ("a", "", None), ("", "a", None), ("ab", "c", float("nan")), ("a", "bc", float("nan")), (None, None, None)]
    dim = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], "key long, x string, y string, z double")
    facts = spark.createDataFrame([(i, *v) for i, v in enumerate([*values, ("a", None, -0.0), ("new", None, None)])], "row long, x string, y string, z double")
    got = lookup_key_by_digest(facts, dim, "key", ["x", "y", "z"])
    want = lookup_key(facts, dim, "key", ["x", "y", "z"]).select("row", "key")
    assert sorted(got.collect(), key=lambda r: r.row) == sorted(want.collect(), key=lambda r: r.row)
    assert got.where("key is null").count() == 1


def test_a_stored_reporting_view_is_read_without_joins(spark, small_root):
    from incident_lakehouse.plans import gold, refresh
    from incident_lakehouse.plans.publish import Warehouse
    from incident_lakehouse.session import scratch_path
    from incident_lakehouse.sources.feeds import read_feeds

    build = refresh.full_refresh(spark, read_feeds(spark, small_root), Warehouse(spark, scratch_path(spark, "warehouse")))
    assert "Join" not in plan_text(build.view)
    star = gold.star_reporting_view(build.fact, build.dimensions)
    assert build.view.columns == star.columns
    assert build.view.exceptAll(star).isEmpty() and star.exceptAll(build.view).isEmpty()
