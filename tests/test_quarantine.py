"""Quarantine of bad records and replay of mended files.  The files are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incident_lakehouse.plans.publish import Warehouse
from incident_lakehouse.schemas import FINANCIAL_COLUMNS
from incident_lakehouse.streaming import quarantine
from incident_lakehouse.streaming.ingest import IngestionTarget, process_batch, read_bronze, reconcile
from incident_lakehouse.streaming.landing import validate_landed

HEADER = ",".join(FINANCIAL_COLUMNS)


def loss(incident, created="", updated=""):
    return f"{incident}{',' * 17}{created},{updated}"


BAD = "\n".join([HEADER, loss("A"), "B,5", loss('"C\nD"', "yesterday", "2024-02-30"), loss("E", "2024-01-01", "soon"), ""])
MENDED = "\n".join([HEADER, loss("A"), loss("B"), loss("C"), ""])


@pytest.fixture()
def area(spark, tmp_path):
    """A landing area whose files a test may change, and its target."""
    files = {"financial_impact_1": BAD, "financial_impact_2": BAD, "financial_impact_3": MENDED, "financial_impact_4": HEADER, "other": "a\n1"}
    read = lambda: spark.createDataFrame(list(files.items()), "path string, content string")
    return files, IngestionTarget(read, "landing", Warehouse(spark, str(tmp_path / "wh")))


def reviewed(target):
    quarantine.review_landed(target)
    return sorted((r.path, r.record_number, r.fault, r.column_name) for r in quarantine.open_faults(target).collect())


def faults_of(path):
    return [(path, 2, "field_count", ""), (path, 3, "bad_time", "created_at"), (path, 3, "bad_time", "updated_at"), (path, 4, "bad_time", "updated_at")]


def loaded(spark):
    return sorted(r[0] for r in read_bronze(spark, "financial_impact").select("incident_id").collect())


def test_each_fault_is_kept_once_with_its_place(spark, area):
    files, target = area
    for _ in range(2):
        assert reviewed(target) == faults_of("financial_impact_1") + faults_of("financial_impact_2")
    stored = spark.table("cyber_bronze.bad_records")
    assert stored.count() == 8 and stored.where("open").count() == 8
    fields = {r.record_number: r.fields for r in quarantine.open_faults(target).collect()}
    assert fields[2] == ["B", "5"] and fields[3] == ["C\nD", *[""] * 16, "yesterday", "2024-02-30"]
    assert loaded(spark) == []
    bad = {r.path: r.bad_rows for r in validate_landed(target.files()).collect() if r.bad_rows}
    assert bad == {"financial_impact_1": 3, "financial_impact_2": 3}


def test_a_mended_file_is_loaded_once_and_its_faults_close(spark, area):
    files, target = area
    quarantine.review_landed(target)
    files["financial_impact_1"] = MENDED
    files["financial_impact_2"] = BAD.replace("B,5", loss("B"))
    for _ in range(2):
        assert reviewed(target) == faults_of("financial_impact_2")[1:]
        assert loaded(spark) == ["A", "B", "C"]
    assert spark.table("cyber_bronze.bad_records").groupBy("open").count().orderBy("open").collect() == [(False, 8), (True, 3)]
    row = reconcile(target.files()).where("target_table = 'financial_impact'").first()
    assert (row.loads, row.rows_stored, row.missing_rows, row.surplus_rows) == (1, 3, 0, 0)


def test_a_mended_file_that_a_notice_loaded_is_not_loaded_again(spark, area):
    files, target = area
    quarantine.review_landed(target)
    files["financial_impact_1"] = MENDED
    notice = (1, dt.datetime(2024, 9, 3), 1, '{"name":"financial_impact_1"}')
    process_batch(spark, spark.createDataFrame([notice], "message_id bigint, publish_time timestamp, delivery_attempt int, payload string"), 0, target)
    assert reviewed(target) == faults_of("financial_impact_2")
    assert loaded(spark) == ["A", "B", "C"]


def test_a_review_that_breaks_off_is_repeated_whole(spark, area, monkeypatch):
    files, target = area
    quarantine.review_landed(target)
    files["financial_impact_1"] = MENDED

    def fail(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "add", fail)
        with pytest.raises(OSError):
            quarantine.review_landed(target)
    assert reviewed(target) == faults_of("financial_impact_2")
    assert loaded(spark) == ["A", "B", "C"]


def test_an_empty_landing_area(spark, area):
    files, target = area
    files.clear()
    files["other"] = ""
    assert reviewed(target) == [] == reviewed(target)
    assert spark.table("cyber_bronze.bad_records").where(F.col("open")).count() == 0
