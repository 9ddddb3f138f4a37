"""Queries without exact reference SQL, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from incident_lakehouse import jobs
from incident_lakehouse.plans import analytics
from incident_lakehouse.plans.bronze import bulk_load
from incident_lakehouse.plans.publish import Warehouse
from incident_lakehouse.plans.warehouse import Build
from incident_lakehouse.schemas import INCIDENT_COLUMNS
from incident_lakehouse.sources.feeds import read_feeds
from incident_lakehouse.sources.notices import late_notices


def _rank_ok(values, found, q):
    """``found`` occurs and one of its ranks is within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == found]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_quantiles_are_within_rank_tolerance(spark, mid_root):
    view = Build(read_feeds(spark, mid_root)).reporting_rows
    for col, fn in (("days_to_discovery", analytics.approx_detection_quantiles),
                    ("total_loss_usd", analytics.approx_loss_quantiles_by_industry)):
        groups = defaultdict(list)
        for r in view.where(F.col(col).isNotNull()).select("industry_primary", col).collect():
            groups[r[0]].append(float(r[1]))
        for r in fn(view).collect():
            values = groups[r.industry_primary]
            assert r.n == len(values)
            for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                assert _rank_ok(values, float(v), q), (col, r.industry_primary, q)


def test_approx_distinct_companies_within_six_percent(spark, mid_root):
    """Only companies that lost records or money count; one made-up industry has none of them."""
    build = Build(read_feeds(spark, mid_root))
    unhurt = build.silver_incidents.limit(3).withColumns({
        "industry_primary": F.lit("unhurt"), "data_compromised_records": F.lit(0).cast("long"), "incident_id": F.lit(None).cast("string")})
    incidents = build.silver_incidents.unionByName(unhurt)
    hurt = {r[0] for r in build.silver_losses.where("total_loss_usd > 0").select("incident_id").collect()} - {None}
    companies, rows = defaultdict(set), defaultdict(int)
    for r in incidents.select("industry_primary", "incident_id", "company_name", "data_compromised_records").collect():
        rows[r[0]] += 1
        if r[2] is not None and (r[1] in hurt or (r[3] or 0) > 0):
            companies[r[0]].add(r[2])
    got = {r.industry_primary: r for r in analytics.approx_distinct_companies_by_industry(incidents, build.silver_losses).collect()}
    assert {k: r.rows for k, r in got.items()} == rows and got["unhurt"].approx_companies == 0
    for industry, r in got.items():
        exact = len(companies[industry])
        assert abs(r.approx_companies - exact) <= 0.06 * exact + 1e-9


def test_late_notices(spark):
    landed = spark.createDataFrame([("in/a.csv", dt.datetime(2024, 1, 1, 0, 0, 0))], "path string, modification_time timestamp")
    decoded = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, 1, 0, 0), 1, "in/a.csv", None),
        (2, dt.datetime(2024, 1, 1, 1, 0, 1, 500000), 1, "in/a.csv", None),
        (2, dt.datetime(2024, 1, 1, 2, 0, 0), 2, "in/a.csv", None),
        (3, dt.datetime(2024, 1, 2), 1, "in/missing.csv", None),
    ], "message_id bigint, publish_time timestamp, delivery_attempt int, file_name string, error string")
    rows = late_notices(decoded, landed).collect()
    assert [(r.message_id, r.delay_seconds, r.deliveries) for r in rows] == [(2, 3601, 2)]


def test_bulk_load_keeps_text_and_parses_times(spark, tmp_path):
    # A made-up two-row CSV file of the incidents feed.
    header = ",".join(INCIDENT_COLUMNS)
    first = ["CYB-1", " NA ", "", "null"] + [""] * 28
    first[INCIDENT_COLUMNS.index("incident_date")] = "2019-12-06T01:34:26+02:00"
    first[INCIDENT_COLUMNS.index("attack_chain")] = '"cafÃ©, x"'
    first[INCIDENT_COLUMNS.index("notes")] = '"two\nlines"'
    second = ["CYB-2"] + [""] * 31
    second[INCIDENT_COLUMNS.index("created_at")] = "2019-02-30"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "incidents.csv").write_text("\n".join([header, ",".join(first), ",".join(second)]) + "\n")
    out = bulk_load(spark, str(tmp_path / "in"), "incidents_master", Warehouse(spark, str(tmp_path / "wh")))
    rows = {r.incident_id: r for r in out.collect()}
    assert out.columns == INCIDENT_COLUMNS
    one = rows["CYB-1"]
    assert one.company_name == " NA " and one.company_revenue_usd is None and one.country_hq == "null"
    assert one.incident_date.replace(tzinfo=None) == dt.datetime(2019, 12, 5, 23, 34, 26)
    assert one.attack_chain == "café, x" and one.notes == "two\nlines"
    assert rows["CYB-2"].created_at is None


def test_decode_and_route_notices(spark, small_root):
    decoded = jobs.decode_notices(spark, small_root)
    raw = spark.read.parquet(small_root + "/file_notices.parquet")
    assert decoded.count() == raw.count()
    routed = jobs.route_arrivals(spark, small_root).collect()
    names = {r.file_name: r.target_table for r in routed}
    for name, target in names.items():
        if "incidents_master" in name:
            assert target == "incidents_master"
        elif target is not None:
            assert target in name


def test_cast_failures_count_only_present_values(spark, small_root):
    report = {(r.feed, r.column_name): r for r in jobs.cast_failure_report(spark, small_root).collect()}
    assert ("incidents_master", "incident_date") in report
    assert ("financial_impact", "is_loss_range_valid") not in report
    assert all(r.failed <= r.present for r in report.values())
