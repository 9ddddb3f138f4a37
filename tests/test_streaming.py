"""File ingestion, continuous Silver and running KPIs, on small made-up inputs.

The CSV files and notices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incident_lakehouse.plans import analytics
from incident_lakehouse.plans.publish import Warehouse
from incident_lakehouse.plans.warehouse import Build
from incident_lakehouse.schemas import FINANCIAL_COLUMNS, INCIDENT_COLUMNS
from incident_lakehouse.sources.feeds import read_feeds
from incident_lakehouse.streaming import running_kpis, silver_stream
from incident_lakehouse.streaming.ingest import (
    IngestionTarget,
    backfill,
    ingestion_summary,
    process_batch,
    read_bronze,
    read_ingestion_log,
    reconcile,
    start_ingestion,
)
from incident_lakehouse.streaming.landing import landing_folder, validate_landed

NOTICE_SCHEMA = "message_id bigint, publish_time timestamp, delivery_attempt int, payload string"


def _csv(columns, rows, crlf=False):
    end = "\r\n" if crlf else "\n"
    return end.join([",".join(columns)] + [",".join(r) for r in rows]) + end


def _incident_row(i):
    vals = [""] * len(INCIDENT_COLUMNS)
    vals[0] = f"CYB-{i:010d}"
    vals[INCIDENT_COLUMNS.index("created_at")] = "2024-01-01 00:00:00"
    vals[INCIDENT_COLUMNS.index("notes")] = '"line one\nline ""two"""'
    return vals


FILES = {
    "in/incidents_master_01.csv": _csv(INCIDENT_COLUMNS, [_incident_row(1), _incident_row(2), _incident_row(3)]),
    "in/incidents_master+a b [1] %20.csv": _csv(INCIDENT_COLUMNS, [_incident_row(4)]),
    "in/financial_impact_bad.csv": _csv(FINANCIAL_COLUMNS, [["CYB-1", "5"]]),
    "in/market_impact_empty.csv": "incident_id,stock_ticker\n",
    "in/x/market_impact/financial_impact_1.csv": _csv(FINANCIAL_COLUMNS, [["CYB-1"] + [""] * 18], crlf=True),
    "in/Market_Impact_02.csv": "a,b\n1,2\n",
}


@pytest.fixture()
def landing(tmp_path):
    """The files above in a real folder."""
    for name, text in FILES.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("utf-8"))
    return str(tmp_path / "landing")


def _target(spark, landing, tmp_path):
    target = IngestionTarget(lambda: landing_folder(spark, landing), landing, Warehouse(spark, str(tmp_path / "wh")))
    target.open()
    return target


def test_validate_landed_files(spark, landing):
    out = {r.path: r for r in validate_landed(landing_folder(spark, landing)).collect()}
    assert set(out) == set(FILES)
    assert out["in/incidents_master_01.csv"].status == "SUCCESS"
    assert out["in/incidents_master_01.csv"].data_rows == 3
    assert out["in/incidents_master+a b [1] %20.csv"].data_rows == 1
    assert out["in/financial_impact_bad.csv"].bad_rows == 1
    assert out["in/market_impact_empty.csv"].status == "SUCCESS" and out["in/market_impact_empty.csv"].data_rows == 0
    assert out["in/x/market_impact/financial_impact_1.csv"].target_table == "financial_impact"
    assert out["in/x/market_impact/financial_impact_1.csv"].status == "SUCCESS"
    unknown = out["in/Market_Impact_02.csv"]
    assert unknown.target_table is None and unknown.bad_rows is None and unknown.status == "FAILED"


LOSS_HEADER = ",".join(FINANCIAL_COLUMNS) + "\n"


@pytest.mark.parametrize("body, data_rows, bad_rows", [
    ("", 0, 0), ("\n\n", 0, 0), ("," * 18, 1, 0), ("," * 19 + "\n" + "," * 17, 2, 2),
    ('"a,""b""\r\n",' + "," * 17 + "\r\n" + "," * 18, 2, 0),
    ("," * 18 + '"open\n' + "," * 18 + "\n", 1, 1),
    ("," * 17 + " ,\n", 1, 1), ("," * 17 + "2024-02-30,\n", 1, 1), ("," * 17 + '"2024-02-29T01:02:03Z",\n', 1, 0),
    ('5" disk' + "," * 18 + "\n", 1, 0), ("," * 40000, 1, 1),
])
def test_records_and_bad_records(spark, body, data_rows, bad_rows):
    files = spark.createDataFrame([("financial_impact", LOSS_HEADER + body)], "path string, content string")
    row = validate_landed(files).first()
    assert (row.data_rows, row.bad_rows) == (data_rows, bad_rows)


def test_a_file_without_text_has_no_rows(spark):
    row = validate_landed(spark.createDataFrame([("market_impact", "")], "path string, content string")).first()
    assert (row.data_rows, row.bad_rows, row.status) == (0, 0, "SUCCESS")


def _notices(spark, rows):
    t = dt.datetime(2024, 9, 3)
    return spark.createDataFrame([(m, t, a, p) for m, a, p in rows], NOTICE_SCHEMA)


NOTICES = [
    (1, 1, '{"name":"in/incidents_master_01.csv"}'),
    (2, 1, '{"name":"in/financial_impact_bad.csv"}'),
    (3, 1, '{"name":"in/market_impact_empty.csv"}'),
    (4, 1, '{"name":"in/Market_Impact_02.csv"}'),
    (5, 1, '{"bucket":"b"}'),
    (6, 1, '{"name":"in/incidents_master_missing.csv"}'),
    (7, 1, '{"name":"in/incidents_master_01.csv"'),
    (1, 2, '{"name":"in/incidents_master_01.csv"}'),
    (8, 1, '{"name":"in/incidents_master_01.csv"}'),
    (10, 1, '{"name":"in/incidents_master+a b [1] %20.csv"}'),
]


def test_batch_outcomes_and_idempotent_replay(spark, landing, tmp_path):
    target = _target(spark, landing, tmp_path)
    batch = _notices(spark, NOTICES)
    for _ in range(2):
        process_batch(spark, batch, 0, target)
    log = {r.message_id: r for r in read_ingestion_log(spark).collect()}
    assert len(log) == 9
    assert log[1].status == "SUCCESS" and log[1].rows_loaded == 3
    assert log[8].status == "SUCCESS"
    assert log[3].status == "SUCCESS" and log[3].rows_loaded == 0
    assert log[10].status == "SUCCESS" and log[10].rows_loaded == 1
    assert all(log[m].status == "FAILED" and log[m].rows_loaded == 0 for m in (2, 4, 5, 6, 7))
    assert all(log[m].error_message for m in (2, 4, 5, 6, 7))
    assert log[1].error_message is None
    bronze = read_bronze(spark, "incidents_master")
    assert bronze.count() == 7
    assert bronze.where(F.col("notes") == 'line one\nline "two"').count() == 7
    summary = {(r.target_table, r.status): r for r in ingestion_summary(read_ingestion_log(spark)).collect()}
    assert summary[("incidents_master", "SUCCESS")].rows_loaded == 7
    # A later batch does not process the same message ids again.
    process_batch(spark, _notices(spark, [(1, 3, NOTICES[0][2]), (9, 1, NOTICES[0][2])]), 1, target)
    assert read_ingestion_log(spark).count() == 10
    assert read_bronze(spark, "incidents_master").count() == 10


def test_stream_restarts_and_new_checkpoints_lose_nothing(spark, landing, tmp_path):
    source = tmp_path / "notices"
    target = _target(spark, landing, tmp_path)
    _notices(spark, NOTICES[:3]).coalesce(1).write.parquet(str(source / "part1"))
    schema = _notices(spark, NOTICES[:1]).schema

    def run(checkpoint):
        stream = spark.readStream.schema(schema).parquet(str(source / "*"))
        start_ingestion(stream, target, str(tmp_path / checkpoint)).awaitTermination()
        return read_ingestion_log(spark).count(), read_bronze(spark, "incidents_master").count()

    assert run("one") == (3, 3)
    _notices(spark, NOTICES[3:]).coalesce(1).write.parquet(str(source / "part2"))
    assert run("one") == (9, 7)
    assert run("two") == (9, 7)
    assert read_ingestion_log(spark).select("message_id").distinct().count() == 9


def test_backfill_loads_unannounced_files_once_by_their_headers(spark, tmp_path):
    order = list(reversed(FINANCIAL_COLUMNS))
    row = {"incident_id": "CYB-9", "total_loss_usd": "12"}
    files = spark.createDataFrame([
        ("financial_impact_turned", _csv(order, [[row.get(c, "") for c in order]])),
        ("financial_impact_misnamed", _csv(["id", *FINANCIAL_COLUMNS[1:]], [["CYB-8"] + [""] * 18])),
        ("financial_impact_told", _csv(FINANCIAL_COLUMNS, [["CYB-7"] + [""] * 18])),
        ("elsewhere", "a\n1\n"),
    ], "path string, content string")
    target = IngestionTarget(lambda: files, "landing", Warehouse(spark, str(tmp_path / "wh")))
    notices = _notices(spark, [(1, 1, '{"name":"financial_impact_told"}')] * 2)
    for _ in range(2):
        out = {r.path: (r.announced, r.status, r.rows_loaded) for r in backfill(notices, target).collect()}
        assert out == {
            "financial_impact_turned": (False, "SUCCESS", 1), "financial_impact_misnamed": (False, "FAILED", 0),
            "financial_impact_told": (True, "ANNOUNCED", 0), "elsewhere": (False, "FAILED", 0)}
        assert [tuple(r) for r in read_bronze(spark, "financial_impact").select("incident_id", "total_loss_usd").collect()] == [("CYB-9", "12")]
    process_batch(spark, notices, 0, target)
    checked = {r.target_table: (r.loads, r.rows_stored, r.missing_rows, r.surplus_rows) for r in reconcile(files).collect()}
    assert checked == {"incidents_master": (0, 0, 0, 0), "financial_impact": (2, 2, 0, 0), "market_impact": (0, 0, 0, 0)}


def test_reconciliation_shows_a_doubled_row(spark, landing, tmp_path):
    target = _target(spark, landing, tmp_path)
    process_batch(spark, _notices(spark, NOTICES), 0, target)

    def totals():
        rows = {r.target_table: r for r in reconcile(landing_folder(spark, landing)).collect()}
        assert set(rows) == {"incidents_master", "financial_impact", "market_impact"}
        r = rows["incidents_master"]
        return r.loads, r.rows_logged, r.rows_stored, r.missing_rows, r.surplus_rows

    assert totals() == (3, 7, 7, 0, 0)
    stored = read_bronze(spark, "incidents_master")
    first = stored.where("incident_id = 'CYB-0000000001'").limit(1)
    target.warehouse.write_load(first, "cyber_bronze", "incidents_master", "load_id", "doubled")
    assert totals() == (3, 7, 8, 0, 1)


def test_stream_silver_equals_batch_silver(spark, small_root, tmp_path):
    feeds = read_feeds(spark, small_root)
    stream = silver_stream.read_table_stream(spark, f"{small_root}/incident_feed.parquet", feeds.incidents.schema)
    out = str(tmp_path / "silver")
    silver_stream.start_silver_incidents(stream, out, str(tmp_path / "ck")).awaitTermination()
    got = silver_stream.read_silver(spark, out).drop("silver_loaded_at")
    expected = Build(feeds).silver_incidents.drop("silver_loaded_at")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_running_kpis_equal_batch_kpis(spark, small_root, tmp_path):
    feeds = read_feeds(spark, small_root)

    def stream(table, schema):
        return silver_stream.read_table_stream(spark, f"{small_root}/{table}.parquet", schema)

    running_kpis.start_running_kpis(
        stream("incident_feed", feeds.incidents.schema), stream("loss_feed", feeds.losses.schema),
        stream("market_feed", feeds.market.schema), str(tmp_path / "kpis"), str(tmp_path / "ck"),
    ).awaitTermination()
    got = running_kpis.latest_kpis(spark, str(tmp_path / "kpis")).first()
    expected = analytics.kpi_overview(Build(feeds).reporting_rows).first()
    assert got.incidents == expected.incidents
    assert got.total_loss_usd == expected.total_loss_usd
    assert abs(got.avg_loss_usd - expected.avg_loss_usd) < 1e-6 * abs(expected.avg_loss_usd)
    assert abs(got.avg_downtime_hours - expected.avg_downtime_hours) < 1e-9


def test_running_kpis_late_rows_revise_results(spark, tmp_path):
    # Two micro-batches: the loss row of an incident arrives after the incident.
    inc_dir, loss_dir, mkt_dir = (tmp_path / d for d in ("i", "l", "m"))
    inc = [tuple(["CYB-1", "Acme"] + [None] * (len(INCIDENT_COLUMNS) - 2))]
    spark.createDataFrame(inc, ",".join(f"{c} string" for c in INCIDENT_COLUMNS)).write.parquet(str(inc_dir / "a"))
    loss_schema = ",".join(f"{c} string" for c in FINANCIAL_COLUMNS)
    spark.createDataFrame([], loss_schema).write.parquet(str(loss_dir / "a"))
    from incident_lakehouse.schemas import MARKET_COLUMNS
    mkt_schema = ",".join(f"{c} string" for c in MARKET_COLUMNS)
    spark.createDataFrame([], mkt_schema).write.parquet(str(mkt_dir / "a"))

    def run():
        def s(d, schema):
            return spark.readStream.schema(schema).parquet(str(d / "*"))
        running_kpis.start_running_kpis(
            s(inc_dir, ",".join(f"{c} string" for c in INCIDENT_COLUMNS)), s(loss_dir, loss_schema),
            s(mkt_dir, mkt_schema), str(tmp_path / "kpis"), str(tmp_path / "ck")).awaitTermination()
        return running_kpis.latest_kpis(spark, str(tmp_path / "kpis")).first()

    first = run()
    assert first.incidents == 1 and first.total_loss_usd is None
    row = ["CYB-1"] + [None] * (len(FINANCIAL_COLUMNS) - 1)
    row[FINANCIAL_COLUMNS.index("total_loss_usd")] = "100"
    spark.createDataFrame([tuple(row)], loss_schema).write.parquet(str(loss_dir / "b"))
    second = run()
    assert second.total_loss_usd == 100
